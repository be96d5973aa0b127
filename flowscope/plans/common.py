"""Shared plumbing for the jobs: output folders and table access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.session import join_path, work_dir
from flowscope.sources import sinks, tables


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """``out_dir`` when given, else a fresh folder for this run of ``name``."""
    return out_dir if out_dir else work_dir(spark, name)


def out(base: str, *names: str) -> str:
    return join_path(base, *names)


def flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.flow_records(spark, data_dir)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.flow_lines(spark, data_dir)


def small_result(df: DataFrame, path: str) -> DataFrame:
    """``materialise`` for a small result: one file, which keeps its order."""
    return materialise(df.coalesce(1), path)


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as a Parquet table at ``path`` and return the table.

    A job that both writes a side output and returns its result computes the
    result a single time this way; the write also cuts lineage, so a lost
    executor does not replay the upstream shuffles."""
    sinks.write_table(df, path)
    return df.sparkSession.read.parquet(path)
