"""Reading the corpus tables, and storing intermediate results in the shared folder.

A stored table cuts the lineage: what was computed once is read back after an executor is lost, and two
consumers of it don't compute it twice. Stored tables lie under the session's checkpoint folder.

The package explodes computed arrays with the ``_outer`` functions: for the others Spark first filters on the
array's size, and computes the array again for that, even inside a lambda for each element.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import session


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A folder in shared storage that no earlier run used."""
    return f"{session.checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to shared storage as Parquet and read back."""
    path = scratch_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def carried(columns: list[str]) -> Column:
    """The struct ``document`` of some input columns: whatever they are called, they clash with no other name."""
    return F.struct(*(F.col("`" + name.replace("`", "``") + "`") for name in columns)).alias("document")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z only, so the text's length and all other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Identifies a document by its id and text, so that repeated or missing ids don't mix documents.

    Rows alike in both get the same key, and the same results. The key has the type it is read back with from a stored
    table: a join of different types casts one side, and what then groups by key would shuffle the joined rows again.
    """
    return F.struct(
        F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64(F.col(id_column).isNull(), text_or_empty(text_column)).alias("text_hash"),
    ).cast("struct<id:bigint,text_hash:bigint>")
