"""Fuzzy matching of names within edit distance 1, without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    lit,
    sequence,
    struct,
    xxhash64,
)

from starmart.operators.joins import lookup_join
from starmart.operators.sizing import estimate_heavy_partitions
from starmart.scratch import materialize


def match_within_one_edit(names: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) between the IDs of names within edit distance 1 in each block.

    ``names`` has columns ``id``, ``block`` and ``name``, with names unique per block. Each name is
    indexed by every (prefix, suffix) pattern that omits at most one character. Two names share a
    pattern if and only if they differ by one insertion, deletion or substitution. The number of
    names per pattern is bounded by the alphabet size, regardless of block size. Each is linked to
    the pattern's minimum ID, which puts them all in one connected component.
    """
    split_positions = explode(sequence(lit(0), 2 * length("name")))
    prefix = expr("left(name, int(cut DIV 2))")
    suffix = expr("substring(name, int((cut + 1) DIV 2) + 1)")
    # Hash each pattern to 128 bits so that shuffle size is not quadratic in name length.
    pattern = struct(
        xxhash64("block", prefix, suffix), xxhash64(suffix, prefix, "block")
    )
    patterns = (
        _find_candidates(names)
        .withColumn("cut", split_positions)
        .select("id", pattern.alias("pattern"))
    )
    min_id = F.min("id").over(Window.partitionBy("pattern"))
    return patterns.select(col("id").alias("a"), min_id.alias("b")).filter("a != b")


def _find_candidates(names: DataFrame) -> DataFrame:
    """Prefilter to names that equal another in all but one quarter, as any match requires.

    This generates eight blocking keys per name regardless of length, and few names pass. Quarters
    are based on the shorter name of a pair, so each name is keyed as both the shorter and longer.
    """
    blocking_keys = (
        names.selectExpr(
            "*", "explode(array(length(name), length(name) - 1)) AS shorter"
        )
        .selectExpr(
            "*", "int(shorter DIV 4) + 1 AS width", "explode(sequence(0, 3)) AS quarter"
        )
        .selectExpr(
            *names.columns,
            """xxhash64(block, shorter, left(name, quarter * width),
                        right(name, shorter - (quarter + 1) * width), quarter) AS key""",
        )
    )
    shared_keys = materialize(blocking_keys.groupBy("key").count().filter("count > 1"))
    candidates = lookup_join(blocking_keys, shared_keys, "key", "semi").select(
        *names.columns
    )
    return candidates.repartition(estimate_heavy_partitions(names), "id").distinct()
