"""Jobs that build, repair and query the SCD Type 2 history of the customer dimension."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, isnotnull, when

from starmart.operators.facts import lookup_key_as_of
from starmart.operators.history import (
    apply_scd2,
    attribute_changes,
    is_valid_on,
    build_member_states,
    repair_history,
    resolve_overlaps,
)
from starmart.plans.mart import MartLoad, open_mart
from starmart.rules import CleanSource
from starmart.schemas import CUSTOMER
from starmart.scratch import checkpoint, materialize
from starmart.sources.extracts import Source, extract_table
from starmart.sources.layer import open_layer

# The first day after the cutover from the legacy warehouse, which produced stored_customer_dim.
MIGRATION_DATE = date(2024, 1, 1)
LEGACY_YEAR_ENDS = (date(2021, 12, 31), date(2022, 12, 31), date(2023, 12, 31))


def merge_customer_history(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    effective_date: date = MIGRATION_DATE,
) -> DataFrame:
    """Merge the customer extract into the target's history, or the legacy one on the first run.

    Changes that would be backdated are not applied but written to ``refused_customer_change``.
    """
    clean_source = CleanSource(spark, source)
    layer = open_layer(spark, target)
    if layer.is_loaded("dim_customer"):
        existing = layer.read("dim_customer")
    else:
        existing = clean_source.raw("stored_customer_dim").distinct()
    merged, rejected = apply_scd2(
        existing, clean_source.customers, CUSTOMER, effective_date
    )
    layer.publish(
        layer.write_all({"dim_customer": merged, "refused_customer_change": rejected})
    )
    return layer.read("dim_customer")


def replay_customer_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the full customer history from the initial extract and the change feed.

    Existing versions keep their surrogate keys. Existing facts are not re-keyed to the new
    versions; use ``restate_customer_history`` to do both.
    """
    load = MartLoad(source, open_mart(spark, target), change_feed=True)
    load.load_dimensions(["dim_customer"])
    return load.publish().read("dim_customer")


def customer_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return the old and new value of each customer attribute the feed actually changed, by day."""
    clean_source = CleanSource(spark, source)
    states = build_member_states(
        clean_source.customers, clean_source.customer_changes, CUSTOMER
    )
    return attribute_changes(states, CUSTOMER)


def repair_customer_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Fix gaps and overlaps in the legacy history, and flag the versions that were repaired.

    Rejected versions are written to ``rejected_customer_version`` with their reason.
    """
    legacy_history = extract_table(spark, source, "stored_customer_dim")
    repaired, rejected = repair_history(legacy_history, CUSTOMER)
    repaired = checkpoint(repaired)
    outputs = {
        "dim_customer": repaired.drop("repaired"),
        "rejected_customer_version": rejected,
    }
    layer = open_layer(spark, target)
    layer.publish(layer.write_all(outputs))
    return repaired.select(
        "customer_sk", "customer_id", "valid_from", "valid_to", "is_current", "repaired"
    )


def customer_snapshots(
    spark: SparkSession, source: Source, days: Sequence[date] = LEGACY_YEAR_ENDS
) -> DataFrame:
    """Return the legacy customer versions as of each of ``days``, plus a 'current' snapshot."""
    snapshot_dates = {day.isoformat(): day for day in days} | {"current": None}
    snapshots = array(
        *[when(is_valid_on(day), label) for label, day in snapshot_dates.items()]
    )
    versions = extract_table(spark, source, "stored_customer_dim").distinct()
    return versions.select(
        explode(snapshots).alias("snapshot"),
        "customer_sk",
        "customer_id",
        *CUSTOMER.attributes
    ).filter(isnotnull("snapshot"))


def order_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Join orders to legacy customer versions as of the order date. Overlaps use the higher key."""
    clean_source = CleanSource(spark, source)
    timeline = materialize(
        resolve_overlaps(clean_source.raw("stored_customer_dim"), CUSTOMER)
    )
    return lookup_key_as_of(
        clean_source.headers.drop("src_seq"),
        timeline,
        on="customer_id",
        date="order_date",
        sk="customer_sk",
        census=clean_source.raw("order_header"),
    )
