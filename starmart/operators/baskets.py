"""Exact frequent itemset mining for baskets of any size.

A small basket is collected into an array of bounded length, and its pairs are counted within its
partition. A bulk basket's pair count can be quadratic in the catalogue size, so it is never
collected. Bulk baskets use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): each item defers
its ``support - 1`` largest bulk baskets. Two items that share ``support`` baskets must co-occur in
one that neither deferred, so deferred baskets are excluded from candidate generation. They are only
probed to complete the counts of existing candidate pairs.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join
from starmart.operators.sizing import estimate_heavy_partitions, get_shuffle_partitions
from starmart.scratch import materialize
from starmart.session import run_concurrently

# A basket with more rows than this is a bulk basket. This affects performance, not results.
MAX_SMALL_BASKET_ROWS = 512
PAIR_COLUMNS = ["item_a", "item_b"]


class Baskets:
    """Frequent itemset miner over rows of non-null ``basket`` and ``item``. Duplicates count once.

    ``count`` is the number of baskets. An itemset is frequent if it occurs in at least ``support``
    baskets: the greater of ``min_baskets`` and the fraction ``min_share`` of all baskets.
    """

    def __init__(
        self,
        rows: DataFrame,
        min_baskets: int,
        min_share: float = 0.0,
        max_rows: int = MAX_SMALL_BASKET_ROWS,
    ):
        rows = materialize(rows)
        num_partitions = estimate_heavy_partitions(rows)
        basket_sizes = _count_by(rows, ["basket"], "size")
        jobs = {
            "baskets": basket_sizes.agg(count("*"), F.max("size")).first,
            "items": partial(materialize, _count_by(rows, ["item"])),
        }
        stats = run_concurrently(rows.sparkSession, jobs)
        self.count, max_basket_size = stats["baskets"]
        self.support = max(
            min_baskets, math.ceil(Fraction(str(min_share)) * self.count)
        )
        self._max_rows = max_rows
        rows = lookup_join(rows, self._frequent(stats["items"]), "item", "semi")
        self._bulk = None
        if self.count and max_basket_size > max_rows:
            bulk_baskets = materialize(basket_sizes.filter(col("size") > max_rows))
            self._bulk = materialize(
                lookup_join(rows, bulk_baskets, "basket", "semi").distinct()
            )
            rows = lookup_join(rows, bulk_baskets, "basket", "anti")
        items = sort_array(collect_set("item")).alias("items")
        repartitioned = rows.repartition(num_partitions, "basket")
        self._ordinary = materialize(repartitioned.groupBy("basket").agg(items))

    def item_counts(self) -> DataFrame:
        """Return the ``basket_count`` of each potentially frequent ``item``."""
        items = self._ordinary.select(explode("items").alias("item"))
        if self._bulk is not None:
            items = items.unionByName(self._bulk.select("item"))
        return _count_by(items, ["item"])

    def frequent_pairs(self) -> DataFrame:
        """Return every frequent pair ``item_a < item_b`` with its ``basket_count``."""
        if self._bulk is None:
            return self._frequent(
                _count_by(_generate_item_pairs(self._ordinary), PAIR_COLUMNS)
            )
        return self._frequent(self._count_with_bulk())

    def frequent_sets(self) -> DataFrame:
        """Return every frequent itemset of two or more sorted ``items`` with its ``basket_count``.

        Itemsets are extended one item at a time by pattern growth (Han, Pei and Yin, 2000). Each is
        stored with the suffix (``rest``) of every basket containing it: the later items that form a
        frequent itemset with it. Identical suffixes are merged, so cost scales with distinct
        suffixes rather than baskets. An item's number of frequent pairs bounds the suffix length.
        """
        pairs = materialize(self.frequent_pairs())
        itemsets = [pairs.select(array(*PAIR_COLUMNS).alias("items"), "basket_count")]
        suffixes = (
            self._occurrences(pairs.select(*PAIR_COLUMNS))
            .groupBy("basket", "copies", array("item_a").alias("items"))
            .agg(sort_array(collect_list("item_b")).alias("rest"))
        )
        while True:
            extended = materialize(_extend_itemsets(suffixes))
            candidates = extended.withColumn("item", explode("rest")).groupBy(
                "items", "item"
            )
            counts = candidates.agg(F.sum("copies").alias("basket_count"))
            frequent = materialize(self._frequent(counts))
            if frequent.isEmpty():
                return union_all(itemsets)
            itemsets.append(
                frequent.selectExpr(
                    "array_append(items, item) AS items", "basket_count"
                )
            )
            frequent_extensions = frequent.groupBy("items").agg(
                collect_list("item").alias("allowed")
            )
            suffixes = lookup_join(
                extended, frequent_extensions, "items", "inner"
            ).withColumn("rest", array_intersect("rest", "allowed"))

    def _frequent(self, counts: DataFrame) -> DataFrame:
        return counts.filter(col("basket_count") >= self.support)

    def _occurrences(self, pairs: DataFrame) -> DataFrame:
        """Return the baskets that contain each of the given pairs.

        Small baskets that differ only in unpaired items are deduplicated and counted in ``copies``.
        """
        paired_items = pairs.select(
            explode(array(*PAIR_COLUMNS)).alias("item")
        ).distinct()
        basket_items = self._ordinary.select("basket", explode("items").alias("item"))
        unique_baskets = materialize(
            lookup_join(basket_items, paired_items, "item", "semi")
            .groupBy("basket")
            .agg(sort_array(collect_list("item")).alias("items"))
            .groupBy("items")
            .agg(F.min("basket").alias("basket"), count("*").alias("copies"))
        )
        small_matches = lookup_join(
            _generate_item_pairs(unique_baskets, "copies"), pairs, PAIR_COLUMNS, "semi"
        )
        if self._bulk is None:
            return small_matches
        bulk_items = self._bulk.selectExpr("basket", "item AS item_a", "1 AS copies")
        partial_matches = lookup_join(bulk_items, pairs, "item_a", "inner")
        return small_matches.unionByName(self._where_held(partial_matches, "item_b"))

    def _where_held(self, rows: DataFrame, item_col: str) -> DataFrame:
        """Filter to rows whose bulk ``basket`` contains the item in ``item_col``."""
        return lookup_join(
            rows,
            self._bulk.withColumnRenamed("item", item_col),
            ["basket", item_col],
            "semi",
        )

    def _count_with_bulk(self) -> DataFrame:
        with_sizes = lookup_join(
            self._bulk, _count_by(self._bulk, ["basket"], "size"), "basket"
        )
        by_size_desc = Window.partitionBy("item").orderBy(desc("size"), "basket")
        ranked = with_sizes.withColumn("rank", row_number().over(by_size_desc))
        deferred = materialize(
            ranked.filter(col("rank") < self.support).select("basket", "item")
        )
        prefix_items = materialize(
            self._bulk.join(deferred, ["basket", "item"], "anti")
        )
        pairs = union_all(
            [_generate_item_pairs(self._ordinary), self._tiled_pairs(prefix_items)]
        )
        candidates = materialize(
            self._within_reach(_count_by(pairs, PAIR_COLUMNS), deferred)
        )

        deferred_matches = union_all(
            lookup_join(
                candidates,
                deferred.withColumnRenamed("item", item_col),
                item_col,
                "inner",
            )
            .transform(self._where_held, other_col)
            .select("basket", *PAIR_COLUMNS)
            for item_col, other_col in (PAIR_COLUMNS, reversed(PAIR_COLUMNS))
        )
        counts = union_all(
            [candidates, _count_by(deferred_matches.distinct(), PAIR_COLUMNS)]
        )
        return counts.groupBy(*PAIR_COLUMNS).agg(
            F.sum("basket_count").alias("basket_count")
        )

    def _within_reach(self, counts: DataFrame, deferred: DataFrame) -> DataFrame:
        """Prune pairs that cannot reach the minimum support even with their deferred baskets.

        The increase is bounded by both items' total deferred count and by each item's bulk count.
        """
        item_stats = _count_by(deferred, ["item"], "deferred")
        item_stats = materialize(
            item_stats.join(_count_by(self._bulk, ["item"], "bulk"), "item")
        )
        items = self._ordinary.select(explode("items"))
        for side in "ab":
            side_stats = item_stats.toDF(
                *(f"{name}_{side}" for name in item_stats.columns)
            )
            counts = lookup_join(
                counts, side_stats, f"item_{side}", census=items.toDF(f"item_{side}")
            )
        upper_bound = expr(
            "basket_count + least(deferred_a + deferred_b, bulk_a, bulk_b)"
        )
        return (
            counts.fillna(0)
            .filter(upper_bound >= self.support)
            .select(*PAIR_COLUMNS, "basket_count")
        )

    def _tiled_pairs(self, basket_items: DataFrame) -> DataFrame:
        """Generate item pairs with a tiled self-join, so that no task processes a whole basket."""
        num_blocks = ceil(count("*") / self._max_rows).alias("blocks")
        blocked = lookup_join(
            basket_items, basket_items.groupBy("basket").agg(num_blocks), "basket"
        ).withColumn("block", pmod(xxhash64("item"), "blocks"))
        tile_keys = ["basket", "x", "y"]
        all_blocks = "explode(sequence(0, blocks - 1))"
        left = blocked.selectExpr(
            "basket", "item AS item_a", "block AS x", f"{all_blocks} AS y"
        )
        right = blocked.selectExpr(
            "basket", "item AS item_b", f"{all_blocks} AS x", "block AS y"
        )
        pairs = left.repartition(get_shuffle_partitions(left), *tile_keys).join(
            right.hint("merge"), tile_keys
        )
        return pairs.filter("item_a < item_b").select("basket", *PAIR_COLUMNS)


def _generate_item_pairs(baskets: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode small baskets into item pairs. The basket size limit bounds the fan-out per row."""
    exploded = baskets.selectExpr("*", "posexplode(items) AS (at, item_a)")
    item_b_expr = "explode(slice(items, at + 2, size(items))) AS item_b"
    return exploded.selectExpr("basket", "item_a", item_b_expr, *extra_cols)


def _extend_itemsets(suffixes: DataFrame) -> DataFrame:
    """Extend each itemset by each item of its suffix except the last, and merge duplicate rows."""

    def merge_duplicates(rows: DataFrame) -> DataFrame:
        return rows.groupBy("items", "rest").agg(F.sum("copies").alias("copies"))

    exploded = merge_duplicates(suffixes.filter("size(rest) > 1")).selectExpr(
        "*", "posexplode(slice(rest, 1, size(rest) - 1)) AS (at, item)"
    )
    suffix_expr = "slice(rest, at + 2, size(rest)) AS rest"
    return merge_duplicates(
        exploded.selectExpr("array_append(items, item) AS items", suffix_expr, "copies")
    )


def _count_by(
    rows: DataFrame, keys: list[str], count_col: str = "basket_count"
) -> DataFrame:
    return rows.groupBy(*keys).agg(count("*").alias(count_col))
