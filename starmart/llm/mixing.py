"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only DataFrame functions.

Each source has a target word count and is repeated for as many full epochs as fit. The remainder is
a weighted sample without replacement: each document gets an exponential random key divided by its
quality weight, and those with the smallest keys get one extra copy until the target is met.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    pmod,
    regexp_count,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.corpus import (
    DOCUMENT_COLUMNS,
    WORD_PATTERN,
    row_key,
    add_exclusive_prefix_sum,
    text_or_empty,
)
from starmart.llm.storage import materialize
from starmart.operators.sizing import get_shuffle_partitions

# Minimum quality weight. Also the fallback for null and NaN weights.
MIN_QUALITY = 1e-6


def prose_quality_weight() -> Column:
    """Compute a cheap quality weight: the squared fraction of lowercase letters and whitespace."""
    non_prose_chars = length(regexp_replace(text_or_empty(), r"[\p{Ll}\p{Lo}\s]+", ""))
    return F.pow(1 - non_prose_chars / (length(text_or_empty()) + 1), 2)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    volume: float = 1.0,
    max_epochs: int = 1,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a
    sequence assigned round-robin to the sources in code-point order. A budget of ``volume`` times
    the total word count is allocated by weight. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed to the other sources.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies``, ``taken`` (copies times size) and the ``row`` key. Each source is within half a
    document of its target, and the result is deterministic for the same rows and seed.

    A null source is treated as a separate source and sorts last. Null text has size 0, and null IDs
    are preserved. Duplicate rows get the same sampling key but are counted individually. Empty
    input produces empty output.
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError(
            "volume must not be negative, and max_epochs must be at least 1"
        )
    quality_weight = (prose_quality_weight() if quality is None else quality).cast(
        "double"
    )
    doc_stats = materialize(
        docs.select(
            row_key(),
            _source_join_key(),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
            greatest(nanvl(quality_weight, lit(0.0)), lit(MIN_QUALITY)).alias(
                "quality"
            ),
        )
    )
    agg_exprs = [F.sum("size").alias("source_size"), count("*").alias("documents")]
    sources = materialize(
        _assign_weights(doc_stats.groupBy("origin").agg(*agg_exprs), weights)
    )
    uniform = (shiftrightunsigned(xxhash64("row", lit(seed)), 11) + 1) / 2.0**53
    keyed = doc_stats.withColumn("key", -log(uniform) / col("quality"))
    ranked = add_exclusive_prefix_sum(
        keyed, col("size"), "before", ["key", "row"], "origin"
    )

    full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = col("target") - full_epochs * col("source_size")
    copies = full_epochs + (col("before") + col("size") / 2 < remainder).cast("long")
    return _salted_join_sources(
        ranked, _with_targets(sources, volume, max_epochs)
    ).select(
        "row.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
        "row",
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each document by the number of copies that ``mix_sources`` assigned to it."""
    copies = mix.groupBy("row", _source_join_key()).agg(
        F.sum("copies").cast("int").alias("copies")
    )
    keyed = docs.select(
        row_key(), _source_join_key(), struct(*DOCUMENT_COLUMNS).alias("document")
    )
    deduplicated = keyed.groupBy("row", "origin").agg(
        F.max("document").alias("document")
    )
    sampled = deduplicated.join(copies.filter("copies > 0"), ["row", "origin"])
    return sampled.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _assign_weights(
    sources: DataFrame, weights: Sequence[float] | Mapping[str | None, float]
) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    source = col("origin.source")
    if isinstance(weights, Mapping):
        cases = [
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = add_exclusive_prefix_sum(
        sources, lit(1), "rank", [source.asc_nulls_last()]
    )
    weight_array = lit([float(value) for value in values])
    return ranked.withColumn(
        "weight", weight_array[(col("rank") % len(values)).cast("int")]
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * float(volume)
            - zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = remaining_words / uncapped_weight


def _salted_join_sources(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Join documents to a potentially large sources table, salting skewed sources by row count."""
    rows_per_salt = max(docs.count() // (4 * get_shuffle_partitions(docs)), 1)
    num_salts = ceil(col("documents") / rows_per_salt).cast("int")
    # Safe to broadcast: fewer than eight sources per shuffle partition can need multiple salts.
    skewed_sources = broadcast(
        sources.filter(num_salts > 1).select("origin", num_salts.alias("salts"))
    )
    salt = pmod(F.hash("row", "before"), coalesce("salts", lit(1)))
    salted_docs = docs.join(skewed_sources, "origin", "left").withColumn("salt", salt)
    replicated_sources = sources.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_docs.join(replicated_sources, ["origin", "salt"])
