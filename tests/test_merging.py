"""Test that incremental table writes and their manifests stay small."""

import pytest

from starmart.plans.maintenance import register_views
from starmart.session import session_settings
from starmart.sources.layer import Layer
from starmart.sources.merging import (
    LOADS_PER_TIER,
    append_rows,
    filter_by_batch_ids,
    supersede_rows,
)
from tests.tables import collect_sorted_rows, table


def count_scanned_rows(df):
    """Run the query and return the output row count of its largest Parquet scan."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return max(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_manifest_stays_small_after_many_appends(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    max_folders = 0
    for i in range(200):
        layer.publish({"ids": append_rows(layer, "ids", spark.range(i, i + 1, 1, 1))})
        max_folders = max(max_folders, len(layer.tables["ids"].folders))
    assert max_folders < 3 * LOADS_PER_TIER
    assert collect_sorted_rows(Layer(spark, layer.root).read("ids")) == [
        (i,) for i in range(200)
    ]


def test_reads_and_views_exclude_superseded_rows(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    for i in range(LOADS_PER_TIER + 3):
        df = table(spark, "id long, value long", [(i % 3, i), (i % 3, -i)])
        layer.publish({"state": supersede_rows(layer, "state", df, "id")})
    register_views(spark, layer.root, "versions")
    for df in (layer.read("state"), spark.table("versions.state")):
        assert collect_sorted_rows(df, "id", "value") == [
            (0, -9),
            (0, 9),
            (1, -10),
            (1, 10),
            (2, -8),
            (2, 8),
        ]


@pytest.mark.parametrize("ids", [[3, 19_990, 19_999], [None]])
def test_filter_by_batch_ids_skips_non_matching_files(
    spark, tmp_path, as_if_large, ids
):
    stored = Layer(spark, str(tmp_path)).save("ids", spark.range(0, 20_000, 1, 20))
    matched = filter_by_batch_ids(
        table(spark, "id long", [(key,) for key in ids]), stored, "id"
    )
    assert count_scanned_rows(matched) <= 2000
    assert collect_sorted_rows(matched) == [(key,) for key in ids if key]
