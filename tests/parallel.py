"""Run test jobs concurrently, since Spark query planning dominates runtime on small tables."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest


def run_selected(
    request: pytest.FixtureRequest, param_name: str, func: Callable
) -> dict:
    """Apply ``func`` to each ``param_name`` value in the selected tests using the calling fixture.

    Returns completed futures keyed by value, so each failure is raised in the corresponding test.
    """
    values = dict.fromkeys(
        item.callspec.params[param_name]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {value: pool.submit(func, value) for value in values}
