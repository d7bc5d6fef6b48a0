"""Tests for extracts, layers, backups, catalog views, JDBC reads and point-of-sale payment files."""

import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from starmart.errors import (
    ConflictError,
    CorruptBackupError,
)
from starmart.plans.maintenance import (
    back_up,
    compact,
    obsolete_folders,
    register_views,
    restore,
)
from starmart.schemas import FACT_PAYMENTS, PAYMENT
from starmart.scratch import new_scratch_path, get_checkpoint_dir
from starmart.sources.database import Database
from starmart.sources.extracts import extract_table
from starmart.sources.layer import Layer, create_layer
from starmart.sources.payment_files import (
    HEADER,
    QUARANTINE_TABLE,
    ingest_payment_files,
)
from tests.compare import assert_same_rows
from tests.tables import collect_sorted_rows, table


def make_amounts_df(spark, *rows):
    return table(spark, "amount int, year int", rows)


@pytest.fixture
def layer(spark, tmp_path):
    layer = Layer(spark, f"{tmp_path}/layer")
    layer.save(
        "amounts",
        make_amounts_df(spark, (1, 2023), (2, 2024), (3, None)),
        partition_by="year",
    )
    return layer


@pytest.fixture
def derby_url(spark):
    """Return the JDBC URL of an in-memory Derby database in the driver JVM, with no log file."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex}"


def test_write_is_not_visible_until_published(spark, layer):
    snapshot_df = layer.read("amounts")
    files = layer.write("amounts", make_amounts_df(spark, (9, 2025)), "year")
    assert Layer(spark, layer.root).read("amounts").count() == 3
    layer.publish({"amounts": files}, note="kept")
    reopened = Layer(spark, layer.root)
    assert (collect_sorted_rows(reopened.read("amounts")), reopened.notes) == (
        [(9, 2025)],
        {"note": "kept"},
    )
    assert snapshot_df.count() == 3


def test_append_replaces_only_specified_partitions(spark, layer):
    files = layer.append(
        "amounts", make_amounts_df(spark, (4, 2023)), replacing=[2024, None]
    )
    layer.publish({"amounts": files})
    assert collect_sorted_rows(layer.read("amounts")) == [(1, 2023), (4, 2023)]
    assert collect_sorted_rows(layer.read("amounts", [2024])) == []


def test_concurrent_publish_raises_conflict(spark, layer):
    concurrent_layer = Layer(spark, layer.root)
    layer.publish({}, winner=True)
    with pytest.raises(ConflictError):
        concurrent_layer.publish({}, winner=False)
    assert Layer(spark, layer.root).notes == {"winner": True}


def test_create_layer_is_idempotent(layer):
    schemas = {"amounts": layer.schema("amounts"), "fact_payments": FACT_PAYMENTS}
    create_layer(create_layer(layer, schemas), schemas)
    assert layer.read("amounts").count() == 3
    assert layer.read("fact_payments").schema == FACT_PAYMENTS
    assert not layer.is_loaded("fact_payments")


def test_compaction_preserves_rows_and_makes_old_folders_obsolete(spark, layer):
    layer.publish(
        {"amounts": layer.append("amounts", make_amounts_df(spark, (4, 2023)))}
    )
    assert obsolete_folders(spark, layer.root) == []
    compact(spark, layer.root, "amounts")
    compacted_df = Layer(spark, layer.root).read("amounts")
    assert collect_sorted_rows(compacted_df) == collect_sorted_rows(
        layer.read("amounts")
    )
    assert len(compacted_df.inputFiles()) == 3
    assert len(obsolete_folders(spark, layer.root)) == 2


def test_registered_views_expose_published_tables(spark, layer):
    create_layer(layer, {"fact_payments": FACT_PAYMENTS})
    for _ in range(2):
        register_views(spark, layer.root, "dm")
    assert_same_rows(spark.table("dm.amounts"), layer.read("amounts"))
    assert_same_rows(spark.table("dm.fact_payments"), layer.read("fact_payments"))
    assert (
        len(spark.sql("SELECT * FROM dm.amounts WHERE year = 2024").inputFiles()) == 1
    )


def test_restore_recovers_partitions_and_metadata(spark, layer, tmp_path):
    layer.publish({}, last_batch=7)
    assert collect_sorted_rows(back_up(spark, layer.root, f"{tmp_path}/backup")) == [
        ("amounts", 3)
    ]
    restore(spark, f"{tmp_path}/backup", f"{tmp_path}/restored")
    restored = Layer(spark, f"{tmp_path}/restored")
    assert collect_sorted_rows(restored.read("amounts", [2024, None])) == [
        (2, 2024),
        (3, None),
    ]
    assert restored.notes == {"last_batch": 7}


def test_restore_rejects_corrupt_backup(spark, layer, tmp_path):
    back_up(spark, layer.root, f"{tmp_path}/backup")
    next((tmp_path / "backup" / "amounts").rglob("part-*.parquet")).unlink()
    with pytest.raises(CorruptBackupError, match="amounts"):
        restore(spark, f"{tmp_path}/backup", f"{tmp_path}/restored")
    assert Layer(spark, f"{tmp_path}/restored").tables == {}


def test_narrower_types_are_widened(spark, odd):
    payments_df = extract_table(spark, odd, "payment")
    dtypes = {
        "amount": "decimal(9,2)",
        "payment_id": "int",
        "customer_id": "decimal(18,0)",
    }
    narrow_df = payments_df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
    )
    assert_same_rows(
        extract_table(spark, {"payment": narrow_df}, "payment"), payments_df
    )


@pytest.mark.parametrize(
    "ids", [[], [None], [5, 5], [None, -(2**63), -1, 0, 7, 7, 2**63 - 1]]
)
def test_partitioned_jdbc_read_does_not_drop_or_duplicate_rows(spark, derby_url, ids):
    rows = [
        (key, 1, "2024-03-31", "-0.01", "2024-03-31 02:30:00.000001") for key in ids
    ]
    payments_df = table(spark, PAYMENT, rows)
    payments_df.write.jdbc(f"{derby_url};create=true", "receipts")
    for num_partitions in (1, 3, 20):
        jdbc_source = Database(
            derby_url, num_partitions, tables={"payment": "receipts"}
        )
        extracted_df = extract_table(spark, jdbc_source, "payment")
        assert_same_rows(extracted_df, payments_df)
        assert extracted_df.rdd.getNumPartitions() == (
            num_partitions if len(ids) > 2 else 1
        )


@pytest.mark.parametrize("hot_id", [450, None])
def test_jdbc_partitions_are_balanced_with_hot_key_and_outlier(
    spark, derby_url, hot_id
):
    ids = [hot_id if n % 3 == 0 else n for n in range(899)] + [2**62]
    rows = [
        (key, customer_id, None, "1.00", "2024-03-31")
        for customer_id, key in enumerate(ids)
    ]
    payments_df = table(spark, PAYMENT, rows)
    payments_df.write.jdbc(f"{derby_url};create=true", "payment")
    extracted_df = extract_table(spark, Database(derby_url, slices=9), "payment")
    assert_same_rows(extracted_df, payments_df)
    partition_sizes = [
        size for _, size in extracted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 9 and max(partition_sizes) <= 4 / 3 * len(rows) / 9


def test_jdbc_source_repr_hides_credentials():
    # Dummy credentials for testing only.
    jdbc_source = Database(
        "jdbc:example://host;password=swordfish", options={"password": "swordfish"}
    )
    assert "swordfish" not in repr(jdbc_source)


def test_payment_files_are_loaded_or_quarantined_line_by_line(spark, tmp_path):
    # Synthetic CSV lines, including deliberately invalid ones.
    expected_rows = {
        "1,7,2024-01-05,10.005": ("loaded", 1, 7, "2024-01-05", "10.01"),
        '"2"," 7 ", 2024-01-05 ,"-3"': ("loaded", 2, 7, "2024-01-05", "-3.00"),
        "3,n/a,2024-01-05,1": ("loaded", 3, None, "2024-01-05", "1.00"),
        "4,7,2024-01-05": ("malformed", None, None, None, None),
        "5,7,2024-01-05,1,": ("malformed", None, None, None, None),
        '6,7"x,2024-01-05,1': ("malformed", None, None, None, None),
        '7, "7",2024-01-05,1': ("malformed", None, None, None, None),
        " ": ("malformed", None, None, None, None),
        '8,7,2024-01-05,"1,50"': ("rejected", 8, 7, "2024-01-05", None),
        "9,7,2024-02-30,1": ("rejected", 9, 7, None, "1.00"),
    }
    Path(tmp_path / "till.csv").write_text(
        "\r\n".join([HEADER, *expected_rows, "", HEADER])
    )
    result_df = ingest_payment_files(
        spark, f"{tmp_path}/till.csv", f"{tmp_path}/staging"
    )
    assert collect_sorted_rows(result_df) == list(expected_rows.values())
    quarantine_df = Layer(spark, f"{tmp_path}/staging").read(QUARANTINE_TABLE)
    bad_lines = sorted(
        line for line, row in expected_rows.items() if row[0] != "loaded"
    )
    assert collect_sorted_rows(quarantine_df, "raw_line", "file_name") == [
        (line, "till.csv") for line in bad_lines
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "step")
    second_path = new_scratch_path(spark, "step")
    assert first_path != second_path and first_path.startswith(
        get_checkpoint_dir(spark)
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
