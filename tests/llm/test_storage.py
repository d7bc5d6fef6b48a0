"""Tests for materializing intermediate tables in shared storage."""

import platform

import pytest

from starmart.llm import storage


def test_materialize_preserves_rows_and_config_and_releases_memory(spark, monkeypatch):
    release_calls = []
    original_conf = spark.conf.getAll
    monkeypatch.setattr(storage, "release_native_memory", release_calls.append)
    materialized_df = storage.materialize(spark.range(5))
    assert sorted(row.id for row in materialized_df.collect()) == list(range(5))
    assert release_calls == [spark]
    assert spark.conf.getAll == original_conf


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc can trim its heap"
)
def test_jvm_accepts_native_memory_release_request(spark):
    assert storage.release_native_memory(spark)
