"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the one before kept, and the folder of corpus tables. ``run``
writes every stage's result to shared storage and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import contamination, credentials, near_duplicates, packing, quality
from marketlake.llm.jobs import PACK_END
from marketlake.llm.tables import carried, read_table, row_key, stored


def reject_poor(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops what the quality rules reject."""
    return quality.judge(documents, documents.columns).where("kept").select("document.*")


def keep_one_copy(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies, which share 80 % of their runs of five words."""
    chosen = near_duplicates.near_duplicates(documents, shingle=5).where("chosen").select("key")
    return documents.select(carried(documents.columns), row_key().alias("key")) \
        .join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a notable part stands in the benchmark."""
    judged = contamination.judge_contamination(documents, read_table(spark, folder, "benchmark"), documents.columns)
    return judged.where(~F.col("contaminated")).select("document.*")


def mask_credentials(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts; all documents stay."""
    found = credentials.find_credentials(documents, documents.columns)
    text = F.col("document.text")
    found = found.withColumn("masked", F.when(text.isNotNull(), credentials.redact(text, F.col("spans"))))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return found.select(*(changed[name].alias(name) if name in changed else F.col("document").getField(name).alias(name)
                          for name in documents.columns))


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts and packs them into training sequences; one row per piece, with its ids."""
    return packing.pack_documents(documents, end_id=PACK_END, with_ids=True)


STAGES = [
    ("quality rules", reject_poor),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("credential masking", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    rows = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, folder), name.replace(" ", "-"))
    return rows
