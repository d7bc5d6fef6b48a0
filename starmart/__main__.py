"""Entry point for running the CLI with ``python -m starmart`` or spark-submit."""

import sys

from starmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
