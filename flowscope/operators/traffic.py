"""Where malicious traffic shows: bursts per port, and combinations of rate,
duration and TCP flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions import canonical_label, is_finite, is_malicious

#: Length of a window in microseconds.
WINDOW = 600_000_000

FLAGS = ("fin", "syn", "rst", "psh", "ack", "urg", "cwe", "ece")


def port_flood_bursts(df: DataFrame, window: int = WINDOW, least: int = 3, deviations: int = 3) -> DataFrame:
    """Periods in which a port gets far more flows than usual: (dst_port,
    burst_start, burst_end, flows, peak_flows, malicious_flows).

    A port's flows are counted per window of ``window`` microseconds, from the
    first to the last window of the whole table. A window is flooded with at
    least ``least`` flows and more than the port's mean plus ``deviations``
    standard deviations. Flooded windows in a row are one burst. Rows without a
    port or start are left out.

    Windows without flows count for mean and deviation but are never made:
    they add nothing to the sums, only to the number of windows. The
    comparison is exact, in whole numbers: with w windows, total s and squares
    q, a count c is flooded if c*w - s > 0 and (c*w - s)^2 > d^2 * (w*q - s^2)."""
    rows = df.filter(F.col("dst_port").isNotNull() & F.col("flow_start").isNotNull())
    micros = F.unix_micros("flow_start")
    at = ((micros - F.pmod(micros, F.lit(window))) / window).cast("long")
    counts = rows.groupBy("dst_port", at.alias("_w")).agg(F.count("*").alias("_c"), F.sum(is_malicious()).alias("_m"))
    span = rows.agg((F.max(at) - F.min(at) + 1).alias("windows")).first().windows or 0
    whole = lambda c: F.col(c).cast("decimal(38,0)")
    square = F.sum(whole("_c") * whole("_c")).cast("decimal(38,0)")
    usual = counts.groupBy("dst_port").agg(F.sum("_c").alias("_s"), square.alias("_q"), F.max("_c").alias("_top")).filter(F.col("_top") >= least)
    above = F.expr(f"cast(_c as decimal(38,0)) * {span} - _s").cast("decimal(38,0)")
    spread = F.expr(f"({deviations * deviations}) * (_q * {span} - cast(_s as decimal(38,0)) * _s)").cast("decimal(38,0)")
    flooded = counts.filter(F.col("_c") >= least).join(usual, "dst_port").withColumn("_above", above)
    flooded = flooded.filter((F.col("_above") > 0) & (F.col("_above") * F.col("_above") > spread))
    # windows in a row keep the same distance from their place among the flooded
    run = F.col("_w") - F.row_number().over(Window.partitionBy("dst_port").orderBy("_w"))
    bursts = flooded.withColumn("_run", run).groupBy("dst_port", "_run").agg(
        F.timestamp_micros(F.min("_w") * window).alias("burst_start"),
        F.timestamp_micros((F.max("_w") + 1) * window).alias("burst_end"),
        F.sum("_c").alias("flows"),
        F.max("_c").alias("peak_flows"),
        F.sum("_m").alias("malicious_flows"),
    )
    return bursts.drop("_run")


def power_band(c: str) -> Column:
    """The greatest power of ten not above a value, 0 below 1, and NULL for
    NULL, NaN and infinite values. A long holds no band above 10^18."""
    digits = F.length(F.floor(F.col(c)).cast("string"))
    return F.when(is_finite(c), F.when(F.col(c) < 1, F.lit(0)).otherwise(F.rpad(F.lit("1"), digits, F.lit("0")).cast("long")))


def traffic_patterns(df: DataFrame) -> DataFrame:
    """Flows and malicious flows for each combination of duration, packet rate
    (both by power of ten) and the TCP flags that occur in a flow. Rows without
    a label are left out."""
    flags = F.concat_ws("+", *(F.when(F.col(f"{flag}_flag_count") > 0, F.lit(flag.upper())) for flag in FLAGS))
    keys = {"duration_band": power_band("flow_duration"), "packet_rate_band": power_band("flow_packets_s"), "flags": flags}
    found = df.filter(F.col("label").isNotNull()).groupBy(*(c.alias(name) for name, c in keys.items()))
    found = found.agg(F.count("*").alias("flows"), F.sum(is_malicious()).alias("malicious_flows"))
    return found.withColumn("malicious_share", F.col("malicious_flows") / F.col("flows"))


def sensor_label_mix(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Flows per sensor and canonical label. Flows of files that the manifest
    doesn't list have a NULL sensor. Flows are counted per file before they
    meet the manifest, which then has one row for each file."""
    counts = df.groupBy("capture_file", canonical_label("label").alias("label_key")).agg(F.count("*").alias("_n"))
    sensors = manifest.groupBy("file_name").agg(F.max("sensor").alias("sensor"))
    joined = counts.join(sensors, F.col("capture_file") == F.col("file_name"), "left")
    return joined.groupBy("sensor", "label_key").agg(F.sum("_n").alias("flows"))
