from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortpay.sources import files
from cohortpay.sources import store as storage
from cohortpay.sources.scratch import get_checkpoint_root, materialize, scratch_scope
from cohortpay.sources.store import Document, Store
from cohortpay.sources.tables import create_small_df
from tests.support import assert_same_rows, collect_stage_metrics, collect_tuples


@pytest.fixture
def table(spark, output_dir):
    return Store(spark, output_dir).table("things")


def make_key_value_df(spark, *rows):
    return create_small_df(spark, rows, "key int, value string").coalesce(1)


def test_document_read_returns_latest_version(spark, output_dir):
    document = Store(spark, output_dir).document("note")
    with pytest.raises(FileNotFoundError):
        document.read()
    for version in range(1, 8):
        document.write({"версия": version})
        assert document.read() == {"версия": version}


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(make_key_value_df(spark, (1, "old")))
    failing_df = spark.range(0, 4, 1, 4).select(
        F.col("id").cast("int").alias("key"),
        F.when(F.col("id") == 3, F.raise_error("stopped"))
        .otherwise("new")
        .alias("value"),
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="stopped"):
            write(failing_df)
    assert collect_tuples(table.read()) == [(1, "old")]


def test_concurrent_write_conflict_raises_instead_of_losing_rows(
    spark, table, monkeypatch
):
    table.append(make_key_value_df(spark, (1, "first")))
    original_write = Document.write

    def write_after_concurrent_append(document, *args):
        monkeypatch.undo()
        table.append(make_key_value_df(spark, (2, "faster")))
        original_write(document, *args)

    monkeypatch.setattr(Document, "write", write_after_concurrent_append)
    with pytest.raises(FileExistsError):
        table.append(make_key_value_df(spark, (3, "slower")))
    assert sorted(collect_tuples(table.read())) == [(1, "first"), (2, "faster")]


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id in (0, 0, 1, 1):
        table.append(make_key_value_df(spark, (batch_id, "x")), batch_id)
    table.compact()
    table.append(make_key_value_df(spark, (1, "x")), 1)
    assert sorted(collect_tuples(table.read())) == [(0, "x"), (1, "x")]
    assert len(table.folders()) == 1


def test_upsert_replaces_all_rows_for_key_across_compactions(spark, table, monkeypatch):
    monkeypatch.setattr(storage, "UPSERTS_BEFORE_COMPACTION", 2)
    for rows in (
        [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
        [(1, "e")],
        [],
        [(2, "f"), (2, "g")],
    ):
        table.upsert(make_key_value_df(spark, *rows), ["key"])
    assert sorted(collect_tuples(table.read())) == [
        (1, "e"),
        (2, "f"),
        (2, "g"),
        (3, "d"),
    ]
    assert len(table.folders()) == 2


def test_compaction_merges_small_appends_without_rewriting_large_directory(
    spark, table, monkeypatch
):
    monkeypatch.setattr(storage, "APPENDS_BEFORE_COMPACTION", 3)
    table.append(
        make_key_value_df(spark, *((n, str(n)) for n in range(5000))), note="kept"
    )
    (large_dir,) = table.folders()
    for batch_id in (0, 1, 2, 2, 3):
        table.append(
            make_key_value_df(spark, (-1 - batch_id, "x")), batch_id, order_by=["key"]
        )
    assert table.folders()[0] == large_dir and len(table.folders()) == 3
    assert table.read().count() == 5004 and table.notes() == {"note": "kept"}


def test_numeric_csv_is_read_in_multiple_partitions(spark, output_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    df = session.range(0, 9000, 1, 1).withColumn("split", F.lit("train"))
    stored_df = Store(session, output_dir).table("sets").replace(df, "csv", ["split"])
    assert (
        stored_df.count() == 9000
        and stored_df.select(F.spark_partition_id()).distinct().count() > 5
    )


def test_rejects_schema_or_key_mismatch(spark, table):
    table.append(make_key_value_df(spark, (1, "x")))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1))
    with pytest.raises(ValueError, match="keyed"):
        table.upsert(make_key_value_df(spark), ["key"])


def test_materialized_data_stays_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = materialize(spark.range(0, 1, 1, 1), "trial")
    with scratch_scope():
        (path,) = materialize(outer_df, "trial").inputFiles()
        assert get_checkpoint_root(spark).removeprefix(
            "file:"
        ) in path and files.exists(spark, path)
    assert not files.exists(spark, path) and outer_df.count() == 1


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)


def test_read_after_large_upsert_does_not_shuffle_unchanged_rows(
    spark, output_dir, without_broadcasts
):
    table = Store.at(spark, output_dir).table("figures")
    table.upsert(
        spark.range(20_000).selectExpr("nullif(id % 10000, 0) key", "'old' value"),
        ["key"],
    )
    table.upsert(
        spark.range(-5, 50).selectExpr("nullif(id, 0) key", "'new' value"), ["key"]
    )
    actual_rows = []
    stages = collect_stage_metrics(
        spark, lambda: actual_rows.extend(collect_tuples(table.read()))
    )
    upserted_rows = [(key or None, "new") for key in range(-5, 50)]
    assert_same_rows(
        actual_rows, upserted_rows + 2 * [(key, "old") for key in range(50, 10_000)]
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1000
