"""Governance jobs: sensitive-data scans, threshold alarms and storage accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas, session
from marketlake.operators import governance
from marketlake.plans import inputs
from marketlake.sources import tables
from marketlake.sources.feeds import read_table, spread_if_narrow

# What the scan reads: landed message text and icon-service bodies, with the time that dates a row.
SCAN_TARGETS = [
    ("bar_feed", "value", "received_at"),
    ("trade_feed", "value", "received_at"),
    ("icon_loads", "body", "requested_at"),
]
FINDINGS_TABLE = "scan_findings"


def sensitive_data_scan(spark: SparkSession, folder: str, database: str | None = None, location: str | None = None) -> DataFrame:
    """Scan every landed text row for e-mail, IPv4, card-like and phone values and store the counts
    (never the values) in a findings table, which is returned."""
    inputs.prepare(spark)
    targets = [(spread_if_narrow(read_table(spark, folder, t, [c])), t, c) for t, c, _ in SCAN_TARGETS]
    findings = governance.scan_sensitive(spark, targets)
    database = database or session.run_database("governance")
    location = location or session.run_folder(spark, "sensitive_data_scan")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    name = tables.create_table(spark, f"{database}.{FINDINGS_TABLE}", schemas.FINDINGS_DDL, f"{location}/{FINDINGS_TABLE}")
    tables.append(findings, name)
    return spark.table(name)


def daily_sensitive_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Sensitive-data matches per day, table and detector."""
    inputs.prepare(spark)
    targets = [(spread_if_narrow(read_table(spark, folder, t, [c, ts])), t, c, ts) for t, c, ts in SCAN_TARGETS]
    return governance.daily_findings(targets)


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_samples", ["metric", "resource", "ts", "value"])


def storage_size_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets and days whose average stored size exceeds one gigabyte."""
    inputs.prepare(spark)
    return governance.threshold_alarm(_samples(spark, folder), "bucket_size_bytes", "avg", ">", 1e9)


def storage_alarm_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The date on which each bucket will exceed one gigabyte if it keeps growing as it has."""
    return governance.alarm_forecast(storage_size_alarm(spark, folder), 1e9)


def sensitive_findings_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets and days with ten or more sensitive-data findings."""
    inputs.prepare(spark)
    return governance.threshold_alarm(_samples(spark, folder), "sensitive_findings", "sum", ">=", 10)


def lake_storage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and files committed per layer and day, with the running total."""
    inputs.prepare(spark)
    return governance.lake_storage_by_day(read_table(spark, folder, "lake_files"))
