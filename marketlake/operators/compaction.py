"""Small-file compaction of lake tables.

A table is rewritten so that each partition holds as few files as fit below the target size with a tenth to spare,
since rows differ in size. The plan comes from the table's own files (``_metadata.file_path`` and ``file_size``), reduced to
one row per partition. Each planned file is one task and takes a range of a partition's old rows, in their order, so they
stay as well sorted and compressed as they were. Rows are never changed, dropped or deduplicated.

Tables written by a streaming file sink are owned by that sink's commit log, so they are compacted
into a separate destination and the source is left alone; in place they are refused. Tables that must be compacted
while an ingest goes on are those of ``sources/live_tables``. Catalog tables are compacted in place: only
partitions that get fewer files are rewritten, to a new folder whose rows are compared with the table's.
A table without partitions is then switched to that folder. A partitioned one is written back from it, and
the new folder is only removed once the table has all its rows again.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.sources import live_tables

DEFAULT_TARGET_BYTES = 512 * 1024 * 1024
FILLED = 0.9  # of the target size that planned files take up on average


def compaction_candidates(files: DataFrame, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Per table and partition of a file listing (each path once): file and small-file counts, bytes,
    the fewest files bin-packing could leave, and whether rewriting would lower the count."""
    t = F.lit(int(target_bytes))
    distinct = files.dropDuplicates(["file_path"])
    agg = distinct.groupBy("table_name", "ref_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("file_size_bytes") < t).cast("long").alias("n_small_files"),
        F.sum("file_size_bytes").cast("long").alias("total_bytes"),
    )
    after = F.greatest(F.lit(1).cast("long"), ((F.col("total_bytes") + t - 1) / t).cast("long"))
    return agg.withColumn("min_files_after", after).withColumn("candidate", F.col("n_files") > F.col("min_files_after"))


def _per_file(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys, F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def file_layout(df: DataFrame, partition: str | None) -> DataFrame:
    """Files, bytes and rows per partition of a file-based DataFrame, from its file metadata. Rows
    are first reduced to one per file, so the result has one row per partition."""
    keys = [partition] if partition else []
    return _per_file(df, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"), F.sum("rows").alias("rows")
    )


def bucketed(spark: SparkSession, df: DataFrame, partition: str | None, target_bytes: int = DEFAULT_TARGET_BYTES,
             only_candidates: bool = False) -> tuple[DataFrame, dict]:
    """``df``, which reads files, laid out for writing: one task per planned file of each table partition, with the
    rows in the order of the old files and of their rows.

    Returns the DataFrame and the plan (partitions, files before, planned files after, rows before). With
    ``only_candidates``, both leave out partitions that would keep more than half of their files: so what was compacted is left
    alone the next time, even if its bytes have shrunk. The layout has one row per
    table partition (table metadata, not table data), so it is brought to the driver to number the files.
    """
    parts, total = [], 0
    layout = file_layout(df, partition).collect()
    for r in layout:
        files = max(1, math.ceil(r["bytes"] / (FILLED * target_bytes)))
        if not only_candidates or 2 * files <= r["files"]:
            parts.append((r[partition] if partition else None, total, files, r["files"], r["rows"]))
            total += files
    plan = {
        "partitions": len(parts),
        "files_before": int(sum(p[3] for p in parts)),
        "planned_files_after": total,
        "rows_before": int(sum(p[4] for p in parts)),
    }
    # The number of each old file's first row within its partition.
    keys = [partition] if partition else []
    earlier = Window.partitionBy(*keys).orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    starts = _per_file(df, keys).select(F.col("file_path").alias("_path"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_start"))
    placed = df.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_row")).join(starts, "_path")
    if partition:
        sizes = spark.createDataFrame([(*p[:3], p[4]) for p in parts],
                                      f"_key {df.schema[partition].dataType.simpleString()}, _first int, _n int, _rows long")
        placed = placed.join(sizes, placed[partition].eqNullSafe(sizes["_key"]))
    else:
        placed = placed.withColumns({"_first": F.lit(0), "_n": F.lit(max(1, total)), "_rows": F.lit(max(1, plan["rows_before"]))})
    file = F.expr("CAST(_first + least((_start + _row) * _n DIV _rows, _n - 1) AS INT)")
    return placed.repartitionById(max(1, total), file).sortWithinPartitions(*keys, "_start", "_row").select(*df.columns), plan


def rewrite(spark: SparkSession, df: DataFrame, destination: str, partition: str | None,
            target_bytes: int = DEFAULT_TARGET_BYTES, fmt: str = "parquet", only_candidates: bool = False) -> dict:
    """Write ``df`` to ``destination`` as few files per partition as ``target_bytes`` allows and
    return the plan; nothing is written if the plan is empty."""
    out, plan = bucketed(spark, df, partition, target_bytes, only_candidates)
    if only_candidates and not plan["partitions"]:
        return plan
    writer = out.write.format(fmt).mode("errorifexists")
    if partition:
        writer = writer.partitionBy(partition)
    writer.save(destination)
    return plan


def fingerprint(df: DataFrame) -> tuple:
    """Count and an order-free digest of all rows: equal for equal multisets of rows."""
    digest = F.xxhash64(*(F.col(f"`{c}`") for c in df.columns))
    row = df.agg(F.count(F.lit(1)), F.sum(digest.cast("decimal(38,0)")), F.sum((digest % 1_000_003).cast("long") * (digest % 999_983))).first()
    return tuple(row)


def compact_path(spark: SparkSession, source: str, destination: str, partition: str | None = "ref_date",
                 target_bytes: int = DEFAULT_TARGET_BYTES, fmt: str = "parquet") -> dict:
    """Compact the table at ``source`` (its commit log is honoured, so a streaming sink's folder is
    read as its readers see it) into ``destination``, and verify the row count."""
    df = spark.read.format(fmt).load(source)
    report = rewrite(spark, df, destination, partition, target_bytes, fmt)
    after = spark.read.format(fmt).load(destination)
    rows_after = after.count()
    if rows_after != report["rows_before"]:
        raise RuntimeError(f"compaction of {source} changed the row count: {report['rows_before']} -> {rows_after}")
    report["rows_after"] = rows_after
    report["files_after"] = after.select(F.input_file_name()).distinct().count()
    return report


def _hadoop_delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _has_sink_log(spark: SparkSession, table: str) -> bool:
    """Whether a streaming file sink keeps its commit log in the table's folder."""
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    log = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(details["Location"], "_spark_metadata")
    return log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(log)


def compact_table(spark: SparkSession, table: str, staging_root: str,
                  target_bytes: int = DEFAULT_TARGET_BYTES) -> dict:
    """Compact a catalog table in place, through a new folder under ``staging_root``.

    Partitions that are compact already are left alone. If anything fails, the error names the folder with the
    new copy, which is kept. A table without partitions goes on living in that folder, and its old
    files stay where they are.
    """
    meta = spark.catalog.getTable(table)
    if _has_sink_log(spark, table):
        raise ValueError(f"{table} belongs to a stream, whose log lists its files: compact it into another folder with compact_path")
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    partition = parts[0] if parts else None
    df = spark.table(table)
    staging = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    report = rewrite(spark, df, staging, partition, target_bytes, only_candidates=True)
    report["table"] = meta.name
    if not report["partitions"]:
        return report | {"rows_after": report["rows_before"]}
    # The table's own schema: types guessed from folder names would turn the text 007 into a number.
    staged = spark.read.schema(df.schema).parquet(staging)
    if partition:
        rewritten = staged.select(partition).distinct().withColumnRenamed(partition, "_key")
        old = df.join(rewritten, df[partition].eqNullSafe(F.col("_key")), "left_semi")
    else:
        old = df
    rows = fingerprint(old)
    if fingerprint(staged.select(*df.columns)) != rows:
        raise RuntimeError(f"the copy of {table} in {staging} has other rows; the table is unchanged")
    if not partition:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{staging}'")
        spark.catalog.refreshTable(table)
        return report | {"rows_after": rows[0]}
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        out, _ = bucketed(spark, staged.select(*df.columns), partition, target_bytes)
        out.write.insertInto(table, overwrite=True)
        spark.catalog.refreshTable(table)
        new = spark.table(table)
        if fingerprint(new.join(rewritten, new[partition].eqNullSafe(F.col("_key")), "left_semi")) != rows:
            raise RuntimeError("the table has other rows than before")
    except Exception as error:
        raise RuntimeError(f"writing {table} back failed; all rows of its rewritten partitions are in {staging}") from error
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    _hadoop_delete(spark, staging)
    return report | {"rows_after": rows[0]}


def compact_catalog(spark: SparkSession, databases: list[str] | None, staging_root: str,
                    target_bytes: int = DEFAULT_TARGET_BYTES) -> list[dict]:
    """Compact every table of every listed database (all databases when ``None``), one job per
    table. Views are skipped, and so are the tables behind live ones. Returns one status per object."""
    names = databases if databases is not None else [d.name for d in spark.catalog.listDatabases()]
    results = []
    for db in names:
        for t in spark.catalog.listTables(dbName=db):
            full = f"{db}.{t.name}"
            if t.tableType == "VIEW" or t.isTemporary:
                results.append({"object_name": full, "object_type": "VIEW", "status": "skipped"})
                continue
            if any(c.name == live_tables.DELIVERY for c in spark.catalog.listColumns(full)):
                results.append({"object_name": full, "object_type": "TABLE", "status": "skipped"})
                continue
            try:
                report = compact_table(spark, full, staging_root, target_bytes)
                results.append({"object_name": full, "object_type": "TABLE", "status": "compacted", **report})
            except Exception as exc:
                results.append({"object_name": full, "object_type": "TABLE", "status": "failed", "error": str(exc)[:500]})
    return results


def compaction_report(objects: DataFrame, files: DataFrame) -> DataFrame:
    """The status of each catalog object with the files and bytes the listing shows for it: tables
    are ``compacted`` and views ``skipped`` (with 0 and 0)."""
    per_table = files.dropDuplicates(["file_path"]).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("file_size_bytes").cast("long").alias("b")
    )
    is_view = F.col("object_type") == F.lit("VIEW")
    joined = objects.join(per_table, objects["object_name"] == per_table["table_name"], "left")
    return joined.select(
        "object_name",
        "object_type",
        F.when(is_view, F.lit("skipped")).otherwise(F.lit("compacted")).alias("status"),
        F.when(is_view, F.lit(0).cast("long")).otherwise(F.coalesce("n", F.lit(0).cast("long"))).alias("files_before"),
        F.when(is_view, F.lit(0).cast("long")).otherwise(F.coalesce("b", F.lit(0).cast("long"))).alias("bytes_before"),
    )
