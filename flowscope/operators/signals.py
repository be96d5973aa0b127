"""Per-label signals: byte ratios and buckets, duration and byte-rate
statistics, outlier flags, correlation with the malicious flag."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.functions import finite_or_null, finite_or_zero, is_malicious

DEFAULT_METRICS = ("flow_duration", "flow_bytes_s")


def ratio_expr(num: str = "fwd_bytes", den: str = "bwd_bytes") -> Column:
    """num / den with NULLs as 0 and a zero denominator replaced by 1, so a zero
    denominator yields the numerator and the result is never NULL."""
    n = F.coalesce(F.col(num), F.lit(0)).cast("double")
    d = F.coalesce(F.col(den), F.lit(0)).cast("double")
    return n / F.when(d == 0, F.lit(1.0)).otherwise(d)


def safe_ratio(df: DataFrame, num: str = "fwd_bytes", den: str = "bwd_bytes", out: str = "ratio") -> DataFrame:
    """Add the forward-to-backward byte ratio as ``out``."""
    return df.withColumn(out, ratio_expr(num, den))


def bucket_expr(ratio: str | Column = "ratio", lo: float = 0.5, hi: float = 2.0) -> Column:
    """First match wins: ZERO (= 0), LO (< lo, negatives included), MID (< hi), HI."""
    r = F.col(ratio) if isinstance(ratio, str) else ratio
    return (
        F.when(r == 0, F.lit("ZERO"))
        .when(r < lo, F.lit("LO"))
        .when(r < hi, F.lit("MID"))
        .otherwise(F.lit("HI"))
    )


def bucketize_ratio(df: DataFrame, col: str = "ratio", lo: float = 0.5, hi: float = 2.0, out: str = "bucket") -> DataFrame:
    return df.withColumn(out, bucket_expr(col, lo, hi))


def ratio_bucket_counts(df: DataFrame, num: str = "fwd_bytes", den: str = "bwd_bytes") -> DataFrame:
    """Rows per ratio bucket; buckets without rows are absent."""
    return (
        df.select(bucket_expr(ratio_expr(num, den)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def ratio_summary(df: DataFrame, key: str = "fwd_packets", num: str = "fwd_bytes", den: str = "bwd_bytes", digits: int = 3) -> DataFrame:
    """Per value of ``key`` (NULL is a group): count and the mean, min and max of
    the byte ratio, rounded. The mean is a mean of ratios, not a ratio of sums."""
    r = ratio_expr(num, den)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("count"),
        F.round(F.avg(r), digits).alias("ratio_mean"),
        F.round(F.min(r), digits).alias("ratio_min"),
        F.round(F.max(r), digits).alias("ratio_max"),
    )


def label_signals(
    df: DataFrame,
    metrics: Sequence[str] = DEFAULT_METRICS,
    by: str = "label",
    invalid: str = "zero",
    stat_digits: int = 3,
    range_digits: int = 1,
) -> DataFrame:
    """Per label (NULL is a group): count, and per metric the mean and population
    standard deviation (rounded to ``stat_digits``) and min and max (rounded to
    ``range_digits``).

    ``invalid='zero'`` counts NULL, NaN and infinite values as 0; ``'skip'``
    leaves them out of the statistics. A one-row group has deviation 0.
    """
    clean = finite_or_zero if invalid == "zero" else finite_or_null
    aggs = [F.count(F.lit(1)).alias("count")]
    for m in metrics:
        v = clean(m)
        aggs += [
            F.round(F.avg(v), stat_digits).alias(f"{m}_mean"),
            F.round(F.stddev_pop(v), stat_digits).alias(f"{m}_std"),
            F.round(F.min(v), range_digits).alias(f"{m}_min"),
            F.round(F.max(v), range_digits).alias(f"{m}_max"),
        ]
    return df.groupBy(by).agg(*aggs)


def outlier_flag_expr(metric: str = "flow_bytes_s", z: float = 3.0) -> Column:
    mean, std, mx = F.col(f"{metric}_mean"), F.col(f"{metric}_std"), F.col(f"{metric}_max")
    hit = (std > 0) & (F.try_divide(mx - mean, std) > z)
    return F.when(F.coalesce(hit, F.lit(False)), F.lit("YES")).otherwise(F.lit("NO"))


def flag_outlier_groups(signals: DataFrame, metric: str = "flow_bytes_s", z: float = 3.0, out: str = "outlier_flag") -> DataFrame:
    """On a signal table, flag groups whose max lies more than ``z`` standard
    deviations above their mean (upper tail only; uses the rounded values)."""
    return signals.withColumn(out, outlier_flag_expr(metric, z))


def rank_signals(signals: DataFrame, by: str = "flow_bytes_s_mean", label: str = "label") -> DataFrame:
    """Order a signal table by ``by`` descending, then label ascending."""
    return signals.orderBy(F.desc(by), F.asc(label))


def flow_summary(df: DataFrame, by: str = "is_malicious", col: str = "flow_duration") -> DataFrame:
    """Per class: mean, sample standard deviation, max and min of ``col``."""
    return df.groupBy(by).agg(
        F.avg(col).alias(f"mean_{col}"),
        F.stddev_samp(col).alias(f"stddev_{col}"),
        F.max(col).alias(f"max_{col}"),
        F.min(col).alias(f"min_{col}"),
    )


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation that is NULL (not an error) for a constant side or
    fewer than two rows: covar_pop / (stddev_pop(x) * stddev_pop(y))."""
    xc = (F.col(x) if isinstance(x, str) else x).cast("double")
    yc = (F.col(y) if isinstance(y, str) else y).cast("double")
    return F.try_divide(F.covar_pop(xc, yc), F.stddev_pop(xc) * F.stddev_pop(yc))


def label_correlation(df: DataFrame, x: str = "flow_duration", y: str = "is_malicious") -> DataFrame:
    """One row: ``rows`` with both sides present, and their Pearson ``correlation``."""
    both = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return both.agg(F.count(F.lit(1)).alias("rows"), pearson(x, y).alias("correlation"))


def flow_zscore_outliers(
    df: DataFrame,
    metric: str = "flow_bytes_s",
    by: str = "label",
    z: float = 3.0,
    keep: Sequence[str] = ("flow_id", "ingested_at", "label"),
) -> DataFrame:
    """Flag single flows whose metric lies more than ``z`` population standard
    deviations above their label's mean (NULL, NaN and infinity count as 0).

    Per-label statistics come from one aggregation and are joined back; the
    statistics table has one row per label, so the planner can broadcast it,
    and a hot label never lands in a single task.
    """
    rows = df.filter(F.col(by).isNotNull()).select(*keep, finite_or_zero(metric).alias("v"))
    stats = rows.groupBy(by).agg(F.avg("v").alias("_m"), F.stddev_pop("v").alias("_s"))
    joined = rows.join(stats, by)
    scored = joined.withColumn("z", (F.col("v") - F.col("_m")) / F.col("_s"))
    return scored.filter((F.col("_s") > 0) & (F.col("z") > z)).select(*keep, "v", "z")


def _merge_partials(parts: list[tuple[int, float, float, float, float]]) -> tuple[int, float, float, float]:
    """Combine per-slice (n, mean, population deviation, max, min) into one
    (n, mean, deviation, max) with Chan's parallel formulas; a slice set whose
    min equals its max has deviation exactly 0."""
    n = sum(p[0] for p in parts)
    mean = sum(p[0] * p[1] for p in parts) / n
    m2 = sum(p[0] * p[2] * p[2] + p[0] * (p[1] - mean) ** 2 for p in parts)
    hi = max(p[3] for p in parts)
    lo = min(p[4] for p in parts)
    std = 0.0 if hi == lo else math.sqrt(max(m2 / n, 0.0))
    return n, mean, std, hi


def iterative_outlier_trim(
    df: DataFrame,
    metric: str = "flow_bytes_s",
    by: str = "label",
    z: float = 3.0,
    slices: int = 16,
) -> DataFrame:
    """Per label, repeatedly drop values more than ``z`` standard deviations
    above the mean until a round drops nothing (or the deviation is 0).

    Only the largest values are ever removed, so a label's kept set is always
    "every value up to a cutoff" and is described by a few numbers. The value
    table is hash-partitioned once by (label, salt) and persisted, which
    spreads a hot label over ``slices`` partitions; every round is then a
    single stage without a shuffle: filter through a broadcast table of
    per-label cutoffs and aggregate per (label, salt). The per-slice partial
    statistics (labels x slices rows) are merged on the driver. A label stops
    when a round removes nothing or its deviation is 0.
    """
    spark = df.sparkSession
    values = df.filter(F.col(by).isNotNull()).select(F.col(by).alias("_label"), finite_or_null(metric).alias("v"))
    values = values.filter(F.col("v").isNotNull()).withColumn(
        "_salt", F.pmod(F.xxhash64("v", F.monotonically_increasing_id()), F.lit(slices))
    )
    values = values.repartition(slices, "_label", "_salt").persist(StorageLevel.MEMORY_AND_DISK)

    def stats(kept: DataFrame) -> dict:
        rows = kept.groupBy("_label", "_salt").agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("v").alias("m"),
            F.stddev_pop("v").alias("s"),
            F.max("v").alias("hi"),
            F.min("v").alias("lo"),
        ).collect()
        parts: dict = {}
        for r in rows:
            parts.setdefault(r["_label"], []).append((r["n"], r["m"], r["s"], r["hi"], r["lo"]))
        return {label: _merge_partials(p) for label, p in parts.items()}

    try:
        state = {}
        for label, (n, m, s, c) in stats(values).items():
            state[label] = {"n0": n, "n": n, "m": m, "s": s, "c": c, "rounds": 0, "done": s == 0}
        while active := [(k, v["c"], v["m"], v["s"]) for k, v in state.items() if not v["done"]]:
            # The per-label cutoffs travel inside the plan as a literal map.
            cut = F.create_map(
                *[x for k, c, m, sd in active for x in (F.lit(k), F.struct(F.lit(c), F.lit(m), F.lit(sd)))]
            )[F.col("_label")]
            c, m, sd = cut.getField("col1"), cut.getField("col2"), cut.getField("col3")
            kept = values.filter(cut.isNotNull() & (F.col("v") <= c) & ~((F.col("v") - m) / sd > z))
            fresh = stats(kept)
            for label, _, _, _ in active:
                st = state[label]
                n, m, s, c = fresh.get(label, (0, None, 0.0, None))
                if n < st["n"]:
                    st.update(n=n, m=m, s=s, c=c, rounds=st["rounds"] + 1, done=(s == 0))
                else:
                    st["done"] = True
    finally:
        values.unpersist()
    rows = [(k, v["n"], v["n0"] - v["n"], v["rounds"], v["m"], v["s"]) for k, v in state.items()]
    schema = f"{by} string, kept_rows long, removed_rows long, rounds int, final_mean double, final_std double"
    return spark.createDataFrame(rows, schema)


def flag_column(df: DataFrame, label: str = "label") -> DataFrame:
    return df.withColumn("is_malicious", is_malicious(label))
