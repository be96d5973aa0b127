"""Read the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.session import join_path, require_path

FLOW_RECORDS = "flow_records"
FLOW_LINES = "flow_lines"
CAPTURE_FILES = "capture_files"
SERVICE_PORTS = "service_ports"
FLOW_ENDPOINTS = "flow_endpoints"


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; a missing table fails loudly."""
    path = table_path(data_dir, name)
    require_path(spark, path)
    return spark.read.parquet(path)


def flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLOW_RECORDS)


def flow_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLOW_LINES)


def capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CAPTURE_FILES)


def service_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SERVICE_PORTS)


def flow_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLOW_ENDPOINTS)
