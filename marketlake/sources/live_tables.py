"""Lake tables that stay whole and readable while one job appends to them and others rewrite parts of them.

Behind the name of such a table is a view over a Parquet table whose partitions are known to the catalog: one per
delivery and, if the table has one, value of its partition column.

* An append writes files to a folder of its own, then enters all of them in the catalog. Repeating a delivery replaces
  what an unfinished attempt entered.
* A rewrite enters new files for some partition values, and the old folders for all others, into a new table. Replacing
  the view is the one step that shows it. Until then, and if anything fails, readers see the old rows.

No file is ever changed or deleted, so queries that run meanwhile end undisturbed; old files can be removed by their
age. Appends and rewrites of one table must follow each other. Lakes outlive a session with a persistent catalog.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DELIVERY = "delivery_number"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def create(spark: SparkSession, name: str, ddl: str, location: str, partition: str | None = None) -> str:
    """The table ``name`` if it is missing. Its files go below ``location``."""
    if not spark.catalog.tableExists(name):
        _show(spark, name, _new_version(spark, name, ddl, location, partition), location, partition)
    return name


def _new_version(spark: SparkSession, name: str, ddl: str, location: str, partition: str | None) -> str:
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    keys = ", ".join([partition] * bool(partition) + [DELIVERY])
    spark.sql(f"CREATE TABLE {version} ({ddl}, {DELIVERY} BIGINT) USING parquet PARTITIONED BY ({keys}) "
              f"LOCATION '{location}/{version.split('.')[-1]}'")
    return version


def _show(spark: SparkSession, name: str, version: str, location: str, partition: str | None) -> None:
    columns = ", ".join(f"`{c}`" for c in spark.table(version).columns if c != DELIVERY)
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('version' = '{version}', 'files' = '{location}', "
              f"'partition' = '{partition or ''}') AS SELECT {columns} FROM {version}")


def _properties(spark: SparkSession, name: str) -> tuple[str, str, str | None]:
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return found["version"], found["files"], found["partition"] or None


def deliveries(spark: SparkSession, name: str) -> DataFrame:
    """The table's rows with the number of the delivery that brought them."""
    return spark.table(_properties(spark, name)[0])


def _write(rows: DataFrame, location: str, partition: str | None) -> list[tuple]:
    """Writes rows to a new folder; returns each partition value found with its folder and number of rows."""
    folder = f"{location}/files/{uuid.uuid4().hex}"
    writer = rows.write.partitionBy(partition) if partition else rows.write
    writer.parquet(folder)
    value = F.col(partition) if partition else F.lit(None)
    counts = rows.sparkSession.read.schema(rows.schema).parquet(folder).groupBy(value.alias("value")).count().collect()
    below = (lambda value: f"/{partition}={NULL_FOLDER if value is None else value}") if partition else (lambda value: "")
    return [(r["value"], folder + below(r["value"]), r["count"]) for r in counts]


def _key(partition: str | None, value, delivery: int) -> str:
    own = f"{partition} = {'NULL' if value is None else repr(str(value))}, " if partition else ""
    return f"{own}{DELIVERY} = {delivery}"


def _enter(spark: SparkSession, version: str, partition: str | None, found: list[tuple]) -> None:
    """Makes folders, given as (value, delivery, folder), partitions of a table."""
    if found:
        spark.sql(f"ALTER TABLE {version} ADD " + " ".join(
            f"PARTITION ({_key(partition, value, delivery)}) LOCATION '{folder}'" for value, delivery, folder in found))


def append(spark: SparkSession, name: str, rows: DataFrame, delivery: int) -> int:
    """Appends the rows of a delivery and returns their number. Rows that an earlier attempt entered for it go."""
    version, location, partition = _properties(spark, name)
    found = _write(rows.select(spark.table(name).columns), location, partition)
    for (entered,) in spark.sql(f"SHOW PARTITIONS {version} PARTITION ({DELIVERY} = {delivery})").collect():
        value = entered.split("/")[0].partition("=")[2] if partition else None
        spark.sql(f"ALTER TABLE {version} DROP PARTITION ({_key(partition, None if value == NULL_FOLDER else value, delivery)})")
    _enter(spark, version, partition, [(value, delivery, folder) for value, folder, _ in found])
    return sum(n for _, _, n in found)


def layout(spark: SparkSession, name: str) -> DataFrame:
    """``folder``, number of ``files`` and their ``bytes`` for each partition ``value`` and ``delivery``."""
    version, _, partition = _properties(spark, name)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    files = spark.table(version).select(
        (F.col(partition) if partition else F.lit(None).cast("string")).alias("value"), F.col(DELIVERY).alias("delivery"),
        path.alias("path"), F.col("_metadata.file_size").alias("size")).distinct()
    return files.groupBy("value", "delivery").agg(
        F.min(F.regexp_replace("path", "/[^/]*$", "")).alias("folder"), F.count("*").alias("files"), F.sum("size").alias("bytes"))


def rewrite(spark: SparkSession, name: str, rows: DataFrame, values: list, through: int) -> None:
    """Shows ``rows`` instead of what the deliveries up to ``through`` brought for some partition values.

    All other partitions stay as they are. The list of partitions, which is catalog data, passes through the driver.
    """
    old, location, partition = _properties(spark, name)
    columns = spark.table(name).columns
    kept = [(r.value, r.delivery, r.folder) for r in layout(spark, name).collect() if r.value not in values or r.delivery > through]
    added = [(value, through, folder) for value, folder, _ in _write(rows.select(columns), location, partition)]
    if any(value not in values for value, _, _ in added):
        raise ValueError(f"rows for other partitions of {name} than those to rewrite")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.table(name).schema)
    new = _new_version(spark, name, ddl, location, partition)
    try:
        _enter(spark, new, partition, kept + added)
        _show(spark, name, new, location, partition)
    except Exception:
        spark.sql(f"DROP TABLE {new}")
        raise
    spark.sql(f"DROP TABLE {old}")


def compact(spark: SparkSession, name: str, through: int, order: list[Column], target_bytes: int = 512 << 20) -> tuple[int, int]:
    """Brings the files of finished deliveries together, sorted by ``order``; returns the files before and after.

    Only partition values that get fewer files are rewritten. Within a value, rows are dealt to its files by a hash of
    ``order`` without its last column, so each file can be skipped by what its sorted rows span.
    """
    version, _, partition = _properties(spark, name)
    places = layout(spark, name).collect()
    before = sum(r.files for r in places)
    finished = [r for r in places if r.delivery <= through]
    plan, first = [], 0
    for value in {r.value for r in finished}:
        own = [r for r in finished if r.value == value]
        files = -(-sum(r.bytes for r in own) // target_bytes)
        if files < sum(r.files for r in own):
            plan.append((value, first, files))
            first += files
    if not plan:
        return before, before
    rows = spark.table(version).where(F.col(DELIVERY) <= through)
    if partition:
        sizes = spark.createDataFrame(plan, f"_value {dict(rows.dtypes)[partition]}, _first int, _files int")
        rows = rows.join(sizes, F.col(partition).eqNullSafe(F.col("_value")))
    else:
        rows = rows.withColumns({"_first": F.lit(0), "_files": F.lit(first)})
    file = (F.col("_first") + F.pmod(F.xxhash64(*order[:-1]), F.col("_files"))).cast("int")
    rewrite(spark, name, rows.repartitionById(first, file).sortWithinPartitions(*order), [p[0] for p in plan], through)
    return before, sum(r.files for r in layout(spark, name).collect())
