"""Slowly changing dimensions (SCD Type 2).

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if open-ended).
All window functions here run after deduplicating to one row per member and day, so window
partition size is bounded by the number of days, regardless of how many rows a member has.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    desc,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    nullif,
    row_number,
    struct,
    unix_date,
    when,
)

from starmart.operators.cleaning import deduplicate, get_latest_records
from starmart.operators.dimensions import (
    fill_missing_keys,
    known_members,
    next_key,
    with_unknown_member,
)
from starmart.operators.frames import unpivot_rows, union_all
from starmart.operators.ordering import assign_surrogate_keys
from starmart.schemas import BEGINNING_OF_TIME, Dimension
from starmart.scratch import checkpoint

# Sentinel for a null valid_to when dates are represented as days since the epoch.
_OPEN_END = 2**31 - 1
_MIN_CHANGE_SEQ = -(2**63)


def is_valid_on(as_of: date | None) -> Column:
    """Return a predicate for versions valid on ``as_of``, or flagged current if it is None."""
    if as_of is None:
        return col("is_current")
    return (col("valid_from") <= as_of) & (
        isnull("valid_to") | (col("valid_to") > as_of)
    )


def clamp_to_history_start(column: str) -> Column:
    """Clamp a fact's lookup date to BEGINNING_OF_TIME so earlier facts match the first version."""
    return when(col(column) < BEGINNING_OF_TIME, BEGINNING_OF_TIME).otherwise(
        col(column)
    )


def dimension_as_of(dim: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the versions valid on ``as_of``, or the current versions if it is None."""
    return dim.filter(is_valid_on(as_of))


def apply_scd2(
    dim: DataFrame, members: DataFrame, dimension: Dimension, effective_date: date
) -> tuple[DataFrame, DataFrame]:
    """Merge an extract with one row per member into ``dim``; return (dimension, rejected changes).

    A changed member's current version expires on ``effective_date`` and a new one is inserted with
    the next surrogate key. New members get an initial version. Unchanged and absent members are
    left as is. A change is rejected if the current version starts on or after ``effective_date``,
    as it would rewrite history. If a member has several current versions, the highest key is used.
    """
    sk = dimension.surrogate_key
    key = dimension.natural_key
    attributes = dimension.attributes
    changes = checkpoint(
        members.select(key, *attributes)
        .join(_current_versions(dim, dimension), key, "left")
        .filter(~struct(*attributes).eqNullSafe(col("_current.state")))
        .select(key, *attributes, "_known", f"_current.{sk}", "_current.valid_from")
    )
    is_backdated = coalesce(col("valid_from") >= effective_date, lit(False))
    accepted = changes.filter(~is_backdated)

    to_expire = accepted.filter(isnotnull(sk)).select(
        sk, lit(effective_date).alias("_closed_on")
    )
    existing_versions = dim.join(to_expire, sk, "left").withColumns(
        {
            "is_current": col("is_current") & isnull("_closed_on"),
            "valid_to": coalesce("_closed_on", "valid_to"),
        }
    )
    to_insert = accepted.select(
        key,
        *attributes,
        lit(True).alias("is_current"),
        when(col("_known"), effective_date)
        .otherwise(BEGINNING_OF_TIME)
        .alias("valid_from"),
    )
    new_versions = assign_surrogate_keys(to_insert, [key], sk, next_key(dim, dimension))
    rejected = changes.filter(is_backdated).select(
        key,
        *attributes,
        lit(effective_date).alias("effective_date"),
        col("valid_from").alias("current_valid_from"),
    )
    return (
        union_all([existing_versions, new_versions]).select(*dimension.schema.names),
        rejected,
    )


def diff_members(dim: DataFrame, members: DataFrame, dimension: Dimension) -> DataFrame:
    """Diff an extract against the current versions; return differing members and their current key.

    ``difference`` is 'new', 'returned' (stored, but with no current version), 'lost' (current, but
    not in the extract) or 'changed'. For 'changed' rows, ``attributes`` lists the changed columns.
    """
    sk = dimension.surrogate_key
    key = dimension.natural_key
    attributes = dimension.attributes
    extract = members.select(key, struct(*attributes).alias("_state"))
    change_type = (
        when(isnull("_state"), "lost")
        .when(isnotnull("_current"), "changed")
        .when(col("_known"), "returned")
        .otherwise("new")
    )
    diffs = [
        when(~equal_null(f"_state.{a}", f"_current.state.{a}"), a) for a in attributes
    ]
    changed_attributes = when(col("difference") == "changed", concat_ws(",", *diffs))
    return (
        extract.join(_current_versions(dim, dimension), key, "full")
        .filter("NOT (_state <=> _current.state)")
        .withColumn("difference", change_type)
        .select(
            key, f"_current.{sk}", "difference", changed_attributes.alias("attributes")
        )
    )


def build_member_states(
    members: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Union each member's extract row (null ``effective_date``) with its latest change per day."""
    columns = [dimension.natural_key, *dimension.attributes, "src_seq"]
    return union_all([members.select(*columns), merge_states([changes], dimension)])


def merge_states(tables: Iterable[DataFrame], dimension: Dimension) -> DataFrame:
    """Return the latest state per member and ``effective_date`` across all tables."""
    keys = [dimension.natural_key, "effective_date"]
    return get_latest_records(
        union_all(tables).select(*keys, *dimension.attributes, "src_seq"), keys
    )


def versions_to_states(dim: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert SCD2 versions to states. Any source state for the same day takes precedence."""
    return known_members(dim, dimension).select(
        dimension.natural_key,
        nullif("valid_from", lit(BEGINNING_OF_TIME)).alias("effective_date"),
        *dimension.attributes,
        (F.abs(dimension.surrogate_key) + _MIN_CHANGE_SEQ).alias("src_seq"),
    )


def states_to_versions(states: DataFrame, dimension: Dimension) -> DataFrame:
    """Drop consecutive duplicate states and add the SCD2 validity columns."""
    window = Window.partitionBy(dimension.natural_key).orderBy("effective_date")
    state = struct(*dimension.attributes)
    valid_from = when(isnull("_before"), BEGINNING_OF_TIME).otherwise(
        col("effective_date")
    )
    return (
        states.withColumn("_before", lag(state).over(window))
        .filter(~state.eqNullSafe(col("_before")))
        .withColumns(
            {"valid_from": valid_from, "valid_to": lead("effective_date").over(window)}
        )
        .withColumn("is_current", isnull("valid_to"))
        .drop("_before")
    )


def attribute_changes(states: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per state and changed ``attribute``, with old and new values as strings."""
    window = Window.partitionBy(dimension.natural_key).orderBy("effective_date")
    previous_state = lag(struct(*dimension.attributes)).over(window)
    rows = [
        {
            dimension.natural_key: col(dimension.natural_key),
            "effective_date": col("effective_date"),
            "attribute": name,
            "old_value": col(f"_before.{name}").cast("string"),
            "new_value": col(name).cast("string"),
        }
        for name in dimension.attributes
    ]
    transitions = states.withColumn("_before", previous_state).filter(
        isnotnull("_before")
    )
    return unpivot_rows(transitions, rows).filter(~equal_null("old_value", "new_value"))


def replay_history(states: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the full SCD2 history from member states in one pass.

    Surrogate keys match those from loading the extract and then merging the change feed day by day.
    """
    keyed = assign_surrogate_keys(
        states_to_versions(states, dimension),
        ["effective_date", dimension.natural_key],
        dimension.surrogate_key,
    )
    return with_unknown_member(keyed.select(*dimension.schema.names), dimension)


def restate_history(
    dim: DataFrame, states: DataFrame, dimension: Dimension
) -> DataFrame:
    """Rebuild history from states, reusing keys in ``dim`` for the same member and start date."""
    sk = dimension.surrogate_key
    join_keys = [dimension.natural_key, "valid_from"]
    versions = states_to_versions(states, dimension).join(
        dim.select(sk, *join_keys), join_keys, "left"
    )
    keyed = fill_missing_keys(
        checkpoint(versions), sk, join_keys, next_key(dim, dimension)
    )
    return with_unknown_member(keyed.select(*dimension.schema.names), dimension)


def repair_history(dim: DataFrame, dimension: Dimension) -> tuple[DataFrame, DataFrame]:
    """Make each member's history contiguous; return (repaired history, rejected versions).

    Versions with the same start date are deduplicated to the highest key. Each version then ends
    where the next begins and only the last is current; ``repaired`` flags the modified rows.
    """
    sk = dimension.surrogate_key
    key = dimension.natural_key
    deduped = deduplicate(dim.filter(isnotnull(key)), [key, "valid_from"], [desc(sk)])
    end = lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    is_unchanged = end.eqNullSafe(col("valid_to")) & end.isNull().eqNullSafe(
        col("is_current")
    )
    repaired = deduped.withColumns(
        {"valid_to": end, "is_current": end.isNull(), "repaired": ~is_unchanged}
    )
    reason = when(isnull(key), f"missing_{key}").otherwise("superseded")
    rejected = (
        dim.distinct().join(deduped, sk, "anti").withColumn("reject_reason", reason)
    )
    return repaired, rejected


def resolve_overlaps(dim: DataFrame, dimension: Dimension) -> DataFrame:
    """Split overlapping versions into disjoint intervals, each with the highest key covering it.

    The start and end dates of a member's versions divide its timeline into numbered slots. The
    result has one row per slot covered by at least one version.
    """
    sk = dimension.surrogate_key
    key = dimension.natural_key
    end = coalesce(unix_date("valid_to"), lit(_OPEN_END))
    intervals = checkpoint(
        dim.select(key, sk, unix_date("valid_from"), end)
        .toDF("member", "sk", "start", "end")
        .filter("member IS NOT NULL AND start < end")
        .groupBy("member", "start", "end")
        .agg(F.max("sk").alias("sk"))
    )
    window = Window.partitionBy("member").orderBy("day")
    slots = (
        intervals.select("member", explode(array("start", "end")).alias("day"))
        .distinct()
        .withColumns(
            {"slot": row_number().over(window), "until": lead("day").over(window)}
        )
    )
    start_slots = slots.selectExpr("member", "day AS start", "slot AS first")
    end_slots = slots.selectExpr("member", "day AS end", "slot AS stop")
    slot_ranges = intervals.join(start_slots, ["member", "start"]).join(
        end_slots, ["member", "end"]
    )
    covered_slots = _max_key_per_slot(slot_ranges).join(slots, ["member", "slot"])
    return covered_slots.select(
        col("sk").alias(sk),
        col("member").alias(key),
        date_from_unix_date("day").alias("valid_from"),
        date_from_unix_date(nullif("until", lit(_OPEN_END))).alias("valid_to"),
    )


def _current_versions(dim: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per stored member, flagged ``_known``, with its ``_current`` version if any."""
    sk = dimension.surrogate_key
    key = dimension.natural_key
    version = struct(sk, "valid_from", struct(*dimension.attributes).alias("state"))
    current = max_by(version, when(col("is_current"), col(sk))).alias("_current")
    return (
        dim.filter(isnotnull(key)).groupBy(key).agg(current, lit(True).alias("_known"))
    )


def _max_key_per_slot(slot_ranges: DataFrame) -> DataFrame:
    """Return the highest ``sk`` per member and slot among ranges with ``first <= slot < stop``.

    Exploding every range would produce O(versions * slots) rows per member. As in a sparse table,
    each range is instead covered by two blocks whose width is a power of two. Identical blocks are
    first aggregated to their highest key, so the number of days alone bounds the exploded rows.
    """
    max_sk = F.max("sk").alias("sk")
    block_width_expr = "shiftleft(1, length(bin(stop - first)) - 1)"
    return (
        slot_ranges.withColumn("width", expr(block_width_expr))
        .withColumn("block", expr("explode(array(first, stop - width))"))
        .groupBy("member", "block", "width")
        .agg(max_sk)
        .withColumn("slot", expr("explode(sequence(block, block + width - 1))"))
        .groupBy("member", "slot")
        .agg(max_sk)
    )
