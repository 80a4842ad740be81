"""Session settings and shared storage locations.

All times in the lake are UTC. Jobs that write (streams, compaction, scans) put their output under a
lake root that is read from the session: ``spark.marketlake.lake.dir`` when set, else a folder inside
the cluster's ``spark.checkpoint.dir``. Only when neither is set (a local session, such as a test) is a
fresh folder under the system temporary directory taken and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "spark.marketlake.lake.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC wall clock, adaptive execution with skew handling.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the lake's session settings to an existing session and return it."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "marketlake", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the lake's settings, for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set to a fresh local folder only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="marketlake-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root folder for tables, sinks and stream checkpoints written by the lake's jobs."""
    configured = spark.conf.get(LAKE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/marketlake"


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of one job."""
    return f"{lake_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def run_database(job: str) -> str:
    """A catalog namespace no earlier run used, for one run of one job."""
    return f"{job}_{uuid.uuid4().hex[:8]}"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Keep streaming aggregation state in RocksDB instead of executor memory, for quote streams over
    very many pairs. Must be set before a query's first checkpoint is written."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    return spark
