"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
import logging
import os
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

import starmart
from starmart.errors import JobError
from starmart.models import categories, demand, late_payment, recommendations
from starmart.models import customers as customer_models
from starmart.plans import (
    channels,
    cleaning,
    consolidation,
    dimensions,
    etl,
    facts,
    history,
    incremental,
    maintenance,
    mart,
    register,
    replay,
    restatement,
    snapshots,
    staging,
    summary,
    validation,
)
from starmart.quality import audits, changes, corrections, duplicates, keys, profile
from starmart.reports import (
    baskets,
    customers,
    estimates,
    periods,
    products,
    receivables,
)
from starmart.scratch import checkpoint
from starmart.session import build_session
from starmart.sources import payment_files
from starmart.sources.database import Database
from starmart.streaming import runner

JOBS: tuple[Callable, ...] = (
    etl.run_etl,
    etl.run_etl_with_history,
    incremental.update_mart,
    replay.replay_rejects,
    restatement.restate_customer_history,
    etl.stage_and_build,
    staging.stage_sources,
    mart.build_mart,
    validation.validate_mart,
    validation.check_mart_keys,
    payment_files.ingest_payment_files,
    runner.run_stream,
    maintenance.back_up,
    maintenance.restore,
    maintenance.compact,
    maintenance.obsolete_folders,
    maintenance.register_views,
    staging.rehearse_restore,
    dimensions.load_dim_customer,
    dimensions.load_dim_product,
    dimensions.load_dim_category,
    dimensions.load_dim_time,
    dimensions.dense_calendar,
    dimensions.upsert_products,
    dimensions.upsert_categories,
    dimensions.infer_products,
    history.merge_customer_history,
    history.replay_customer_history,
    history.customer_change_log,
    history.repair_customer_history,
    history.customer_snapshots,
    history.order_versions,
    consolidation.consolidate_customers,
    facts.load_fact_sales,
    facts.load_fact_payments,
    facts.number_order_lines,
    facts.absorb_late_members,
    incremental.update_fact_sales,
    register.update_payment_register,
    summary.refresh_sales_summary,
    channels.load_branch_sales,
    channels.load_till_payments,
    snapshots.load_monthly_balances,
    snapshots.load_order_settlements,
    cleaning.conform_branch_lines,
    cleaning.tidy_customers,
    cleaning.correct_customers,
    cleaning.deduplicate_headers,
    cleaning.quarantine_order_lines,
    profile.profile_sources,
    profile.rejects_by_reason,
    keys.missing_references,
    keys.audit_customer_history,
    audits.month_close_reconciliation,
    audits.duplicate_payments,
    audits.price_outliers,
    corrections.price_suggestions,
    corrections.spelling_suggestions,
    changes.arrival_volumes,
    changes.corrected_orders,
    changes.customer_extract_diff,
    audits.order_audit_sample,
    duplicates.customer_duplicate_groups,
    periods.sales_by_period,
    periods.payments_by_period,
    periods.sales_by_year_category,
    periods.sales_by_month_country,
    periods.payments_by_quarter_country,
    periods.summarize_payments,
    periods.time_rollup,
    periods.sales_cube,
    periods.category_monthly_growth,
    products.sales_by_product,
    products.sales_by_supplier,
    products.sales_by_category,
    products.product_daily_trend,
    products.top_products_per_category,
    products.product_abc_classes,
    products.price_volume_bridge,
    products.dormant_products,
    customers.sales_by_customer,
    customers.sales_by_place_at_sale,
    customers.order_value_percentiles,
    customers.customer_rfm,
    customers.cohort_retention,
    receivables.sales_vs_payments,
    receivables.customer_ledger,
    receivables.credit_limit_breaches,
    receivables.payment_allocation,
    receivables.receivables_aging,
    receivables.days_sales_outstanding,
    baskets.basket_pairs,
    baskets.frequent_baskets,
    baskets.product_copurchase_rank,
    estimates.approx_distinct_buyers,
    estimates.approx_line_quantiles,
    estimates.approx_top_products,
    demand.product_demand_smoothing,
    demand.category_demand_forecast,
    demand.price_elasticity,
    customer_models.customer_segments,
    customer_models.churn_scores,
    late_payment.late_payment_risk,
    recommendations.product_recommendations,
    categories.product_category_imputation,
)

# Environment variables that hold the credentials for a JDBC source.
CREDENTIAL_ENV_VARS = {"user": "STARMART_DB_USER", "password": "STARMART_DB_PASSWORD"}

_ARGUMENT_PARSERS = {date: date.fromisoformat, int: int, float: float}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print or write its result. Return exit code 1 if the job or a check fails."""
    arguments = vars(build_parser().parse_args(argv))
    job, output, num_rows = (arguments.pop(name) for name in ("job", "output", "show"))
    num_partitions = arguments.pop("slices", None)
    if str(arguments.get("source")).startswith("jdbc:"):
        options = {
            k: os.environ[v] for k, v in CREDENTIAL_ENV_VARS.items() if v in os.environ
        }
        arguments["source"] = Database(
            arguments["source"], num_partitions, options=options
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = build_session()
    try:
        result = job(spark, **arguments)
    except (JobError, ValueError) as error:
        print(f"starmart: {error}", file=sys.stderr)
        return 1
    if not isinstance(result, DataFrame):
        for line in result or ():
            print(line)
        return 0
    is_check = "passed" in result.columns
    if is_check:
        # Checkpoint the report so that computing the exit code does not rerun the checks.
        result = checkpoint(result)
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows)
    return int(is_check and not result.filter("NOT passed").isEmpty())


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="starmart", description=starmart.__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parameters = inspect.signature(job).parameters
        for parameter in list(parameters.values())[1:]:
            _add_argument(command, parameter)
        if "source" in parameters:
            slices_help = "connections per table, if the source is a JDBC URL"
            command.add_argument(
                "--slices", type=int, default=Database.slices, help=slices_help
            )
        command.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        command.set_defaults(job=job)
    return parser


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    options = {"type": _ARGUMENT_PARSERS.get(arg_type, str)}
    if arg_type is bool:
        options = {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(parameter.annotation) is Sequence:
        options["nargs"] = "+"
    if parameter.default is parameter.empty:
        command.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        options |= {"default": parameter.default, "help": "default: %(default)s"}
        command.add_argument(flag, **options)
