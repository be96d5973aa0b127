"""Tables that are replaced as a whole: every version has a folder of its own,
and a short list says which one is current. Nothing is ever overwritten, so a
run that stops halfway leaves the current version as it was."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from flowscope.session import join_path, path_exists

PUBLISHED = "published"


def new_version(base: str) -> str:
    """A fresh folder below ``base`` for the tables of a version."""
    return join_path(base, f"version-{uuid.uuid4().hex[:12]}")


def publish(spark: SparkSession, base: str, version: str) -> None:
    """Make ``version`` the current one."""
    row = (_latest(spark, base)[0] + 1, version)
    spark.createDataFrame([row], "number int, version string").coalesce(1).write.mode("append").parquet(join_path(base, PUBLISHED))


def current_version(spark: SparkSession, base: str) -> str | None:
    """The folder of the current version below ``base``, if there is one."""
    return _latest(spark, base)[1]


def _latest(spark: SparkSession, base: str) -> tuple[int, str | None]:
    path = join_path(base, PUBLISHED)
    rows = spark.read.parquet(path).orderBy("number", ascending=False).head(1) if path_exists(spark, path) else []
    return (rows[0].number, rows[0].version) if rows else (0, None)
