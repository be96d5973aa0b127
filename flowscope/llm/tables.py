"""Reading the corpus tables and writing intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.session import join_path, stored
from flowscope.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def store(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a compressed table in ``folder`` and return the table.
    The plan that follows starts from these files, so that a lost executor
    repeats nothing before them, and Spark knows the table's size."""
    return stored(df, join_path(folder, name))
