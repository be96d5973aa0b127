"""Data-quality and traffic profiles of the flow table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions import canonical_label, is_finite, is_malicious, utc_day, utc_hour
from flowscope.operators.quality import quality_condition, valid_condition
from flowscope.schema import DOUBLE_FEATURES, FEATURE_NAMES


def _unpivot_wide(wide: DataFrame, ids: Sequence[str], features: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Turn one row with columns ``<feature>__<stat>`` into one row per feature."""
    structs = [
        F.struct(F.lit(f).alias("feature"), *[F.col(f"{f}__{s}").alias(s) for s in stats]) for f in features
    ]
    return wide.select(*ids, F.explode(F.array(*structs)).alias("_r")).select(*ids, "_r.*")


# Features profiled per aggregation pass. A pass over all 78 features would
# carry hundreds of aggregates, whose generated code exceeds the JVM's method
# size limit and falls back to interpreted execution; passes of 12 stay
# compiled, and each reads only its own columns from the Parquet scan.
FEATURES_PER_PASS = 12


def _in_passes(df: DataFrame, features: Sequence[str], profile) -> DataFrame:
    """Run ``profile(df, chunk)`` over chunks of ``features`` and union them."""
    chunks = [features[i : i + FEATURES_PER_PASS] for i in range(0, len(features), FEATURES_PER_PASS)]
    parts = [profile(df, chunk) for chunk in chunks]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def nonfinite_value_report(df: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Per feature column: NULLs, NaNs, infinities and negative finite values.

    Each pass is a single global aggregation with four counters per column
    (partial aggregation on every task), and its one result row is unpivoted."""
    return _in_passes(df, list(features), _nonfinite_pass)


def _nonfinite_pass(df: DataFrame, features: Sequence[str]) -> DataFrame:
    aggs = []
    for f in features:
        c = F.col(f)
        dbl = f in DOUBLE_FEATURES
        nan = F.isnan(c) if dbl else F.lit(False)
        inf = (F.abs(c) == F.lit(float("inf"))) if dbl else F.lit(False)
        aggs += [
            F.count_if(c.isNull()).alias(f"{f}__nulls"),
            F.count_if(c.isNotNull() & nan).alias(f"{f}__nans"),
            F.count_if(c.isNotNull() & inf).alias(f"{f}__infinities"),
            F.count_if(c.isNotNull() & ~nan & ~inf & (c < 0)).alias(f"{f}__negatives"),
        ]
    wide = df.agg(*aggs)
    return _unpivot_wide(wide, [], features, ["nulls", "nans", "infinities", "negatives"])


def feature_profile_by_label(df: DataFrame, features: Sequence[str] = FEATURE_NAMES, by: str = "label") -> DataFrame:
    """Per label (NULL is a group) and feature: NULLs, non-finite values, and the
    count, mean, population deviation, min and max of the finite values.

    Each pass is one grouped aggregation over a chunk of features (no 78x row
    explosion; the shuffle carries one partial row per task and label), then
    each label's row is unpivoted."""
    return _in_passes(df, list(features), lambda d, chunk: _profile_pass(d, chunk, by))


def _profile_pass(df: DataFrame, features: Sequence[str], by: str) -> DataFrame:
    stats = ["nulls", "non_finite", "finite_count", "mean", "std", "min", "max"]
    aggs = []
    for f in features:
        c = F.col(f)
        fin = F.when(is_finite(c), c.cast("double"))
        aggs += [
            F.count_if(c.isNull()).alias(f"{f}__nulls"),
            F.count_if(c.isNotNull() & ~is_finite(c)).alias(f"{f}__non_finite"),
            F.count(fin).alias(f"{f}__finite_count"),
            F.avg(fin).alias(f"{f}__mean"),
            F.stddev_pop(fin).alias(f"{f}__std"),
            F.min(fin).alias(f"{f}__min"),
            F.max(fin).alias(f"{f}__max"),
        ]
    wide = df.groupBy(by).agg(*aggs)
    return _unpivot_wide(wide, [by], features, stats)


def capture_file_quality(df: DataFrame) -> DataFrame:
    """Per capture file: rows, invalid rows, rows failing the quality rules,
    NULL labels, and repeated rows (rows minus distinct flow ids).

    Rows are first aggregated per (file, flow id) - a key that spreads evenly
    even when one file is huge - and then per file, so the distinct count is
    a plain count of groups."""
    per_flow = df.groupBy("capture_file", "flow_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(~valid_condition()).alias("_invalid"),
        F.count_if(~quality_condition()).alias("_failed"),
        F.count_if(F.col("label").isNull()).alias("_null_label"),
    )
    per_file = per_flow.groupBy("capture_file").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_invalid").alias("invalid_rows"),
        F.sum("_failed").alias("quality_failed_rows"),
        F.sum("_null_label").alias("null_label_rows"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_rows"),
    )
    return per_file.select("capture_file", *[F.col(c).cast("long") for c in per_file.columns[1:]])


def label_variants(df: DataFrame, label: str = "label") -> DataFrame:
    """Per stored label text (NULLs left out): its canonical key and row count."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(label, canonical_label(label).alias("label_key"), "rows")


def repeated_flow_report(df: DataFrame) -> DataFrame:
    """Flows delivered more than once: deliveries, label versions (NULL is a
    value), first and last arrival. Two-level aggregation, no count-distinct."""
    per_label = df.groupBy("flow_id", "label").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last")
    )
    per_flow = per_label.groupBy("flow_id").agg(
        F.sum("_n").cast("long").alias("deliveries"),
        F.count(F.lit(1)).cast("long").alias("label_versions"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
    )
    return per_flow.filter(F.col("deliveries") > 1)


def total_bytes_expr():
    return F.coalesce(F.col("fwd_bytes"), F.lit(0)) + F.coalesce(F.col("bwd_bytes"), F.lit(0))


def hourly_label_traffic(df: DataFrame) -> DataFrame:
    """Flows and bytes per UTC hour of flow start and exact label (NULL a value)."""
    rows = df.filter(F.col("flow_start").isNotNull()).select(
        utc_hour("flow_start").alias("hour_start"), "label", total_bytes_expr().alias("_bytes")
    )
    return rows.groupBy("hour_start", "label").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("_bytes").cast("long").alias("total_bytes")
    )


def late_arrival_report(df: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per capture file: rows, rows that arrived more than ``late_seconds`` after
    the flow ended, and the worst known delay in whole seconds (floor)."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("flow_start") - F.col("flow_duration")
    rows = df.select("capture_file", delay.alias("_delay"))
    return rows.groupBy("capture_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > late_seconds * 1_000_000).alias("late_rows"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def attack_time_windows(df: DataFrame) -> DataFrame:
    """When each attack class was active: flows, first and last flow start per
    canonical attack label and UTC day."""
    rows = df.filter(F.col("label").isNotNull() & F.col("flow_start").isNotNull()).select(
        canonical_label("label").alias("label_key"), "flow_start"
    )
    rows = rows.filter(F.col("label_key") != "BENIGN")
    return rows.groupBy("label_key", utc_day("flow_start").alias("day")).agg(
        F.count(F.lit(1)).alias("flows"), F.min("flow_start").alias("first_start"), F.max("flow_start").alias("last_start")
    )


def port_label_matrix(df: DataFrame) -> DataFrame:
    """Valid flows per (port, label) and each label's share of the port.

    The share is computed over the aggregated matrix (a few rows per port),
    so the per-port window never sees raw rows."""
    from pyspark.sql import Window

    counts = df.filter(valid_condition()).groupBy("dst_port", "label").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("dst_port"))
    return counts.withColumn("port_share", F.col("count") / total)


def service_traffic_summary(flows: DataFrame, ports: DataFrame) -> DataFrame:
    """Traffic per registered service code: flows, malicious flows and bytes.

    A flow counts once for each distinct code of its port; flows whose port has
    no code (or is NULL) count under a NULL code. Flows are aggregated per port
    first, so the join sees one row per port and a hot port costs nothing.
    Both sides are small aggregates; adaptive execution broadcasts whichever
    its measured size allows, and shuffles otherwise."""
    per_port = flows.groupBy("dst_port").agg(
        F.count(F.lit(1)).alias("_flows"),
        F.sum(is_malicious("label")).alias("_mal"),
        F.sum(total_bytes_expr()).alias("_bytes"),
    )
    codes = ports.filter(F.col("service_code").isNotNull()).select(F.col("port").alias("dst_port"), "service_code").distinct()
    joined = per_port.join(codes, "dst_port", "left")
    return joined.groupBy("service_code").agg(
        F.sum("_flows").cast("long").alias("flows"),
        F.sum("_mal").cast("long").alias("malicious_flows"),
        F.sum("_bytes").cast("long").alias("total_bytes"),
    )


def approx_distinct_ports(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct destination ports per label, valid flows."""
    return df.filter(valid_condition()).groupBy("label").agg(
        F.approx_count_distinct("dst_port", rsd).cast("long").alias("distinct_ports")
    )


def approx_duration_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of flow duration per label (valid flows),
    from mergeable quantile summaries with rank error about 1/accuracy."""
    q = F.percentile_approx("flow_duration", [0.5, 0.9, 0.99], accuracy)
    agg = df.filter(valid_condition()).groupBy("label").agg(q.alias("_q"))
    return agg.select(
        "label",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def heavy_hitter_ports(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Ports carrying at least ``share`` of all flows (NULL ports count toward
    the total only).

    Exact counts are cheap here: the grouped count is combined on each task
    before the shuffle, so the shuffle carries one row per port per task no
    matter how hot a port is. The total is a scalar subquery over the same
    per-port counts."""
    counts = df.groupBy("dst_port").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    hits = counts.filter(F.col("dst_port").isNotNull() & (F.col("_n") >= total * F.lit(share)))
    return hits.select("dst_port", F.col("_n").cast("long").alias("approx_count"))
