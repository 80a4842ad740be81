import datetime as dt
import re
import tempfile
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake.operators import compaction


def _files(spark, path):
    return spark.read.parquet(path).select(F.input_file_name()).distinct().count()


def _trade_like(spark):
    rows = [(i % 7, f"d{i % 5}", "A" if i % 3 else None, dt.date(2024, 1, 1 + i % 3) if i % 4 else None) for i in range(400)]
    rows += [(None, None, None, None)] * 3 + [rows[0]] * 2
    return spark.createDataFrame(rows, "transaction_id long, document_id string, asset_id string, ref_date date")


def test_compaction_keeps_rows_and_lowers_file_count(spark):
    root = tempfile.mkdtemp(prefix="compact-")
    src = _trade_like(spark)
    src.repartition(12).write.partitionBy("ref_date").parquet(f"{root}/src")
    before = Counter(tuple(r) for r in spark.read.parquet(f"{root}/src").collect())
    report = compaction.compact_path(spark, f"{root}/src", f"{root}/dst", "ref_date", 1 << 29)
    after = Counter(tuple(r) for r in spark.read.parquet(f"{root}/dst").collect())
    assert after == before
    assert report["files_after"] < report["files_before"]
    assert report["files_after"] == 4  # one file per ref_date, NULL included
    again = compaction.compact_path(spark, f"{root}/dst", f"{root}/dst2", "ref_date", 1 << 29)
    assert Counter(tuple(r) for r in spark.read.parquet(f"{root}/dst2").collect()) == before
    assert again["files_after"] == report["files_after"]


def test_small_target_splits_files(spark):
    root = tempfile.mkdtemp(prefix="compact-small-")
    _trade_like(spark).coalesce(1).write.parquet(f"{root}/src")
    report = compaction.compact_path(spark, f"{root}/src", f"{root}/dst", None, 600)
    assert report["rows_after"] == report["rows_before"]
    assert report["files_after"] >= 2


def test_candidates(spark):
    files = spark.createDataFrame(
        [("p1", "db.t", dt.date(2024, 1, 1), 100), ("p1", "db.t", dt.date(2024, 1, 1), 100),
         ("p2", "db.t", dt.date(2024, 1, 1), 300), ("p3", "db.u", None, 1000)],
        "file_path string, table_name string, ref_date date, file_size_bytes long",
    )
    got = {(r.table_name, r.n_files, r.n_small_files, r.total_bytes, r.min_files_after, r.candidate)
           for r in compaction.compaction_candidates(files, 256).collect()}
    assert got == {("db.t", 2, 1, 400, 2, False), ("db.u", 1, 0, 1000, 4, False)}


def test_catalog_compaction_skips_views(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS cat_test LOCATION '{root}/cat_test'")
    _trade_like(spark).repartition(6).write.partitionBy("ref_date").option("path", f"{root}/t").saveAsTable("cat_test.t")
    spark.sql("CREATE OR REPLACE VIEW cat_test.v AS SELECT * FROM cat_test.t")
    before = Counter(tuple(r) for r in spark.table("cat_test.t").collect())
    results = {r["object_name"]: r for r in compaction.compact_catalog(spark, ["cat_test"], f"{root}/staging")}
    assert results["cat_test.v"]["status"] == "skipped"
    assert results["cat_test.t"]["status"] == "compacted"
    spark.catalog.refreshTable("cat_test.t")
    assert Counter(tuple(r) for r in spark.table("cat_test.t").collect()) == before
    second = {r["object_name"]: r for r in compaction.compact_catalog(spark, ["cat_test"], f"{root}/staging")}
    spark.catalog.refreshTable("cat_test.t")
    assert Counter(tuple(r) for r in spark.table("cat_test.t").collect()) == before
    assert second["cat_test.t"]["files_before"] <= results["cat_test.t"]["files_before"]


def _table(spark, df, partition=None, files=6):
    """A new catalog table of the given rows in many small files."""
    root = tempfile.mkdtemp(prefix="in-place-")
    db = f"c_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/db'")
    writer = df.repartition(files).write.option("path", f"{root}/t")
    (writer.partitionBy(partition) if partition else writer).saveAsTable(f"{db}.t")
    return f"{db}.t", root


def _rows_and_files(spark, table):
    df = spark.table(table)
    return Counter(tuple(r) for r in df.collect()), df.select(F.input_file_name()).distinct().count()


def test_text_partitions_keep_their_names_and_a_second_run_rewrites_nothing(spark):
    rows = spark.createDataFrame([(i, "007" if i % 3 else "a b") for i in range(60)] + [(1, None), (1, None)], "n int, part string")
    table, root = _table(spark, rows, "part")
    before, files = _rows_and_files(spark, table)
    compaction.compact_table(spark, table, f"{root}/staging")
    after, fewer = _rows_and_files(spark, table)
    assert after == before and fewer == 3 < files
    assert compaction.compact_table(spark, table, f"{root}/staging")["partitions"] == 0


def test_a_partition_of_one_row_does_not_split_a_large_one(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") == 0, "small").otherwise("large").alias("part"))
    table, root = _table(spark, rows, "part", 4)
    before, files = _rows_and_files(spark, table)
    compaction.compact_table(spark, table, f"{root}/staging", 1 << 20)
    after, fewer = _rows_and_files(spark, table)
    assert after == before and fewer == 2 < files


def test_equal_rows_spread_over_files(spark):
    root = tempfile.mkdtemp(prefix="equal-")
    spark.createDataFrame([(None, "x")] * 5000, "n int, s string").coalesce(1).write.parquet(f"{root}/src")
    size = spark.read.parquet(f"{root}/src").select("_metadata.file_size").first()[0]
    report = compaction.compact_path(spark, f"{root}/src", f"{root}/dst", None, size // 3)
    assert report["files_after"] == report["planned_files_after"] > 2


def test_a_failed_write_loses_no_rows(spark, monkeypatch):
    rows = spark.createDataFrame([(i, i % 2) for i in range(40)], "n int, part int")
    table, root = _table(spark, rows, "part")
    before, _ = _rows_and_files(spark, table)
    from pyspark.sql import DataFrameWriter

    def fail(*args, **kwargs):
        raise OSError("no space left (made up for the test)")

    monkeypatch.setattr(DataFrameWriter, "insertInto", fail)
    with pytest.raises(RuntimeError, match="staging") as error:
        compaction.compact_table(spark, table, f"{root}/staging")
    copy = spark.read.parquet(re.search(r"are in (\S+)$", str(error.value))[1])
    assert Counter(tuple(r) for r in copy.select("n", "part").collect()) == before
    assert _rows_and_files(spark, table)[0] == before


def test_a_table_without_partitions_moves_to_its_compact_copy(spark):
    table, root = _table(spark, spark.range(50))
    before, _ = _rows_and_files(spark, table)
    compaction.compact_table(spark, table, f"{root}/staging")
    assert _rows_and_files(spark, table) == (before, 1)


def test_files_stay_below_the_target_and_keep_their_order(spark, tmp_path):
    rows = spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit("a").alias("kind"))
    rows.repartitionByRange(40, "id").sortWithinPartitions("id").write.partitionBy("kind").parquet(f"{tmp_path}/old")
    total = sum(f.stat().st_size for f in (tmp_path / "old").rglob("*.parquet"))
    target = total // 4 + 1  # the rows would just fill four files
    compaction.compact_path(spark, f"{tmp_path}/old", f"{tmp_path}/new", "kind", target)
    files = list((tmp_path / "new").rglob("*.parquet"))
    assert len(files) == 5 and max(f.stat().st_size for f in files) <= target
    ids = [pq.read_table(f, columns=["id"])["id"].to_pylist() for f in files]
    assert all(i == sorted(i) for i in ids)
    spans = sorted((r.low, r.high, r.n) for r in spark.read.parquet(f"{tmp_path}/new").groupBy(F.input_file_name())
                   .agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n")).collect())
    assert all(high - low + 1 == n for low, high, n in spans)
