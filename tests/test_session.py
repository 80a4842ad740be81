import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from marketlake import __main__ as command_line
from marketlake import session

PERIOD = """
import datetime as dt
from marketlake import session
from marketlake.operators import quotes
spark = session.local_session(cores="1", shuffle_partitions=1)
rows = spark.sql("SELECT timestamp'2024-05-06 10:00:00' + make_interval(0, 0, 0, 0, id) AS start_window FROM range(6)")
print("hours", [r[0] for r in quotes.filter_period(rows, dt.datetime(2024, 5, 6, 11), dt.datetime(2024, 5, 6, 13))
                .selectExpr("hour(start_window)").collect()])
"""


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_periods_are_utc_whatever_the_machines_zone(zone):
    import os
    env = os.environ | {"TZ": zone, "PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    run = subprocess.run([sys.executable, "-c", PERIOD], env=env, capture_output=True, text=True, timeout=120)
    assert "hours [11, 12]" in run.stdout, run.stderr[-500:]


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    cluster = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(cluster)


def test_only_jobs_over_a_folder_are_offered():
    offered = command_line.jobs()
    assert "priced_trade_view" in offered and not {"trade_messages", "backfill_lake"} & set(offered)


def test_the_command_line_leaves_the_master_to_the_caller(monkeypatch, spark, tmp_path):
    asked = []
    builder = type(session.SparkSession.builder)
    monkeypatch.setattr(builder, "master", lambda self, master: asked.append(master) or self)
    monkeypatch.setattr(command_line, "jobs", lambda: {"numbers": lambda s, folder: s.range(3)})
    monkeypatch.setattr(sys, "argv", ["marketlake", "numbers", "folder", "--output", f"{tmp_path}/out"])
    command_line.main()
    assert not asked and spark.read.parquet(f"{tmp_path}/out").count() == 3
