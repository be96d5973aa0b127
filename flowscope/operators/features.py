"""How the flow features relate: to the malicious flag, and to each other."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions import is_finite, is_malicious
from flowscope.schema import FEATURE_NAMES
from flowscope.session import join_path, stored


def feature_separation(df: DataFrame, folder: str, features: Sequence[str] = FEATURE_NAMES, label: str = "label") -> DataFrame:
    """Per feature, the cut-off that tells malicious from benign rows best:
    (feature, separation, threshold, malicious_share, benign_share).

    The shares are those of the malicious and of the benign rows with a value
    of at most ``threshold``; separation is their difference, the largest that
    any cut-off reaches. NULL, NaN and infinite values don't count, nor do rows
    without a label. A feature without rows of both kinds gets NULLs.

    Rows become counts per feature and value before any shuffle. These lie in
    ranges of values, so that running sums start in all ranges at once, from
    the totals of the ranges before. ``folder`` takes the counts."""
    values = F.array(*(F.col(c).cast("double") for c in features))
    rows = df.filter(F.col(label).isNotNull()).select(is_malicious(label).alias("_bad"), F.posexplode(values).alias("_f", "_v"))
    counts = rows.filter(is_finite("_v")).groupBy("_f", "_v").agg(F.sum("_bad").alias("_m"), F.count_if(F.col("_bad") == 0).alias("_b"))
    counts = stored(counts.repartitionByRange("_f", "_v").withColumn("_range", F.spark_partition_id()), join_path(folder, "value_counts"))

    ranges = counts.groupBy("_f", "_range").agg(F.sum("_m").alias("_rm"), F.sum("_b").alias("_rb"))
    every = Window.partitionBy("_f")
    earlier = every.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "_f",
        "_range",
        *(F.coalesce(F.sum(f"_r{k}").over(earlier), F.lit(0)).alias(f"_before_{k}") for k in "mb"),
        *(F.sum(f"_r{k}").over(every).alias(f"_all_{k}") for k in "mb"),
    )
    ranges = stored(ranges, join_path(folder, "range_totals"))
    within = Window.partitionBy("_f", "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda k: F.try_divide(F.col(f"_before_{k}") + F.col(f"_sum_{k}"), F.col(f"_all_{k}"))
    sums = counts.select("_f", "_range", "_v", *(F.sum(f"_{k}").over(within).alias(f"_sum_{k}") for k in "mb")).join(ranges, ["_f", "_range"])
    cuts = sums.select("_f", F.struct(F.abs(share("m") - share("b")).alias("separation"), F.col("_v").alias("threshold"), share("m").alias("malicious_share"), share("b").alias("benign_share")).alias("_cut"))
    best = cuts.filter(F.col("_cut.separation").isNotNull()).groupBy("_f").agg(F.max("_cut").alias("_cut"))
    names = df.sparkSession.createDataFrame(list(enumerate(features)), "_f int, feature string")
    return names.join(best, "_f", "left").select("feature", "_cut.*")


#: What is kept of a pair of features over the rows where both are present:
#: their number, and of the first feature mean, squared deviations, least and
#: greatest value; then the product of both deviations.
MOMENTS = ("rows", "mean", "square", "least", "most", "product")
PARTIAL = "part int, " + ", ".join(f"{name} binary" for name in MOMENTS)
#: Partial results that are merged in one task.
MERGED = 256


def feature_correlations(df: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Pearson correlation of every pair of features, each over the rows where
    neither value is NULL, NaN or infinite: (feature_a, feature_b, rows,
    correlation), with the features of a pair in the given order. correlation
    is NULL when one of them has fewer than two distinct values there.

    One pass over the table: each task sums up the co-moments of all pairs as
    matrices around its own means, and these are merged in two steps. Squares
    of the values must lie in the range of a double."""
    names = list(features)
    columns = df.select(*(F.col(c).cast("double").alias(str(i)) for i, c in enumerate(names)))
    parts = columns.mapInArrow(_sum_up, PARTIAL).withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGED)))
    merged = parts.groupBy("part").applyInArrow(_merge, PARTIAL).withColumn("part", F.lit(0))
    schema = "feature_a string, feature_b string, rows long, correlation double"
    found = merged.groupBy("part").applyInArrow(lambda table: _correlate(_merge(table), names), schema)
    if df.isEmpty():  # no task has summed up anything
        pairs = [(a, b, 0, None) for i, a in enumerate(names) for b in names[i + 1 :]]
        return df.sparkSession.createDataFrame(pairs, schema)
    return found


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            values = np.stack([x.to_numpy(zero_copy_only=False) for x in batch.columns], axis=1)
            total = _combined(total, _moments(values))
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in total)], names=["part", *MOMENTS])


def _moments(values: np.ndarray) -> list[np.ndarray]:
    """The moments of a batch: entry [a, b] describes feature a over the rows
    where b is present too."""
    there = np.isfinite(values)
    shown = there.astype(float)
    centre = np.where(there, values, 0).sum(axis=0) / np.maximum(1, shown.sum(axis=0))
    apart = np.where(there, values - centre, 0)
    rows = shown.T @ shown
    some = np.maximum(1, rows)
    total = apart.T @ shown
    square = np.maximum(0, (apart * apart).T @ shown - total * total / some)
    product = apart.T @ apart - total * total.T / some
    least, most = np.where(there, values, np.inf).min(axis=0), np.where(there, values, -np.inf).max(axis=0)
    ends = []
    for end, lowest in ((least, True), (most, False)):
        # nearly always some row with the end of a has b as well
        met = ((there & (values == end)).astype(float).T @ shown) > 0
        end = np.where(met, end[:, None], np.inf if lowest else -np.inf)
        for a, b in np.argwhere(~met & (rows > 0)):
            both = values[there[:, a] & there[:, b], a]
            end[a, b] = both.min() if lowest else both.max()
        ends.append(end)
    return [rows, centre[:, None] + total / some, square, *ends, product]


def _combined(one: list[np.ndarray] | None, other: list[np.ndarray]) -> list[np.ndarray]:
    if one is None:
        return other
    (n, mean, square, least, most, product), (m, mean2, square2, least2, most2, product2) = one, other
    rows = n + m
    some = np.maximum(1, rows)
    step = np.where((n > 0) & (m > 0), mean2 - mean, 0)
    weight = n * m / some
    centre = np.where(n == 0, mean2, np.where(m == 0, mean, mean + step * m / some))
    return [rows, centre, square + square2 + step * step * weight, np.minimum(least, least2), np.maximum(most, most2), product + product2 + step * step.T * weight]


def _read(table: pa.Table) -> list[np.ndarray]:
    total = None
    for row in zip(*(table[name] for name in MOMENTS)):
        parts = [np.frombuffer(x.as_buffer(), float) for x in row]
        width = int(len(parts[0]) ** 0.5)
        total = _combined(total, [x.reshape(width, width) for x in parts])
    return total


def _merge(table: pa.Table) -> pa.Table:
    return pa.table({"part": pa.array([0], pa.int32()), **{name: pa.array([x.tobytes()], pa.binary()) for name, x in zip(MOMENTS, _read(table))}})


def _correlate(table: pa.Table, names: Sequence[str]) -> pa.Table:
    rows, _, square, least, most, product = _read(table)
    varied = (most > least) & (most > least).T
    size = np.sqrt(square) * np.sqrt(square.T)
    found = np.clip(np.divide(product, size, out=np.zeros_like(size), where=size > 0), -1, 1)
    a, b = np.triu_indices(len(names), 1)
    name = np.array(names, object)
    return pa.table(
        {
            "feature_a": pa.array(name[a], pa.string()),
            "feature_b": pa.array(name[b], pa.string()),
            "rows": pa.array(rows[a, b].astype(np.int64)),
            "correlation": pa.array(found[a, b], mask=~(varied & (size > 0))[a, b]),
        }
    )
