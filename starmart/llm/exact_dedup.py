"""Exact deduplication by deterministic block naming, after Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, which are sorted so that identical blocks get the same
integer ID (the ``name`` column). Adjacent IDs are paired and the pairs are assigned IDs in the same
way, until each document has a single ID. Contents are compared directly, so hash collisions cannot
cause false matches, and shuffled rows are bounded by the block size regardless of document length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
)

from starmart.llm.corpus import row_key, text_or_empty
from starmart.llm.storage import materialize
from starmart.llm.tasks import Batches, Columns, map_partitions
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join

# A content ID is the partition ID followed by this many bits of dense rank within the partition.
_RANK_BITS = 36
_SORT_COLUMNS = ("digest", "row", "position")
_PASSTHROUGH_COLUMNS = ("row", "width", "position", "repeats")
_RANKED_SCHEMA = (
    "row struct<doc_id: long, variant: long>, width int, position int, repeats long, "
    "name long, edge binary"
)


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Group the documents whose texts are identical. Of each group the largest id stays.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``row``
    key. A null text equals an empty one. A null id is below all others, so it stays only in a
    group without another id. Repeats of a row each count towards the size and share one decision.
    No rows give no rows.
    """
    text_ids = assign_text_ids(docs, block_bytes)
    groups = text_ids.groupBy("level", "name").agg(
        F.max("row.doc_id").alias("keep_id"), F.sum("repeats").alias("group_size")
    )
    matched = lookup_join(
        text_ids, materialize(groups.filter("group_size > 1")), ["level", "name"]
    )
    keep_id = coalesce("keep_id", "row.doc_id")
    return matched.withColumn("repeat", explode(sequence(lit(1), "repeats"))).select(
        "row.doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("row.doc_id")).alias("kept"),
        "row",
    )


def assign_text_ids(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Assign each ``row`` a (``level``, ``name``) key that uniquely identifies its text.

    ``repeats`` is the number of input rows that an output row represents. Each level halves the
    number of IDs in documents that still have several, so the first sort dominates the cost.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    blocks = _split_into_blocks(docs, block_bytes)
    level_results = []
    while True:
        block_ids = _assign_content_ids(blocks)
        if not level_results:
            max_width = block_ids.agg(F.max("width")).first()[0] or 1
        level = lit(len(level_results)).alias("level")
        level_results.append(
            block_ids.filter("width = 1").select("row", level, "name", "repeats")
        )
        if max_width == 1:
            return union_all(level_results)
        blocks = _pair_adjacent_blocks(block_ids.filter("width > 1"))
        max_width = (max_width + 1) // 2


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block. ``width`` is the document's block count, or 1 for empty text."""
    texts = docs.select(row_key(), text_or_empty().cast("binary").alias("bytes"))
    num_blocks = greatest(ceil(length("bytes") / block_bytes), lit(1)).cast("int")
    blocks = transform(
        sequence(lit(0), col("width") - 1),
        lambda i: substring("bytes", i * block_bytes + 1, block_bytes),
    )
    return texts.withColumn("width", num_blocks).select(
        "row",
        "width",
        lit(1).alias("repeats"),
        posexplode(blocks).alias("position", "content"),
    )


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    """Concatenate each ID at an even position with the next one. The last ID may be unpaired."""
    is_left = col("position") % 2 == 0
    pair_ids = [F.max(when(side, col("name"))) for side in (is_left, ~is_left)]
    return block_ids.groupBy(
        "row",
        shiftright(col("width") + 1, 1).alias("width"),
        shiftright("position", 1).alias("position"),
    ).agg(
        F.sum(when(is_left, col("repeats"))).alias("repeats"),
        concat_ws(",", *pair_ids).cast("binary").alias("content"),
    )


def _assign_content_ids(blocks: DataFrame) -> DataFrame:
    """Replace each ``content`` value with an integer ID in the ``name`` column.

    Contents are sorted by a short digest first, which keeps the range partition bounds small, and
    are then compared byte by byte. The partition key also includes the row, so a skewed value is
    spread over many partitions. The values at the partition boundaries, about two per partition,
    are collected to the driver so that a value spanning partitions gets a single ID.
    """
    partitioned = blocks.withColumn("digest", xxhash64("content")).repartitionByRange(
        *_SORT_COLUMNS
    )
    sorted_blocks = partitioned.sortWithinPartitions("digest", "content")
    ranked = materialize(map_partitions(sorted_blocks, _rank_partition, _RANKED_SCHEMA))
    boundaries = ranked.filter("edge IS NOT NULL").select("name", "edge").collect()
    first_ids: dict[bytes, int] = {}
    id_map = {
        old_id: first_ids.setdefault(bytes(content), old_id)
        for old_id, content in sorted(boundaries)
    }
    changed_ids = {
        old_id: new_id for old_id, new_id in id_map.items() if old_id != new_id
    }
    block_ids = ranked.filter("width IS NOT NULL").drop("edge")
    if not changed_ids:
        return block_ids
    lookup = pa.table({"name": list(changed_ids), "first": list(changed_ids.values())})
    joined = block_ids.join(
        broadcast(block_ids.sparkSession.createDataFrame(lookup)), "name", "left"
    )
    return joined.withColumn("name", coalesce("first", "name")).drop("first")


def _rank_partition(batches: Batches) -> Iterator[Columns]:
    """Assign content IDs and emit an ``edge`` row for each value with the first or last digest."""
    last_id, last_content, boundaries = (
        TaskContext.get().partitionId() << _RANK_BITS,
        None,
        [],
    )
    for batch in batches:
        content, digests = batch["content"], batch["digest"].to_numpy()
        differs = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        is_new = np.append(content[0].as_py() != last_content, differs)
        ids = last_id + np.cumsum(is_new)
        passthrough = {column: batch[column] for column in _PASSTHROUGH_COLUMNS}
        yield {**passthrough, "name": ids, "edge": pa.nulls(len(batch))}

        boundary_digests = (boundaries[0][0] if boundaries else digests[0], digests[-1])
        boundary_indices = np.flatnonzero(is_new & np.isin(digests, boundary_digests))
        boundaries = [
            boundary for boundary in boundaries if boundary[0] in boundary_digests
        ]
        boundaries += [
            (digests[i], ids[i], content[i].as_py()) for i in boundary_indices
        ]
        last_id = ids[-1]
        last_content = content[-1].as_py()
    if boundaries:
        _, ids, contents = zip(*boundaries)
        yield {
            **dict.fromkeys(_PASSTHROUGH_COLUMNS, [None] * len(boundaries)),
            "name": ids,
            "edge": contents,
        }
