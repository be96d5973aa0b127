"""Data-quality and traffic profile jobs over the flow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import features, profile, traffic
from flowscope.plans.common import flows
from flowscope.session import work_dir
from flowscope.sources import tables


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and feature: NULLs, non-finite values, finite statistics."""
    return profile.feature_profile_by_label(flows(spark, data_dir))


def nonfinite_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: NULL, NaN, infinite and negative value counts."""
    return profile.nonfinite_value_report(flows(spark, data_dir))


def capture_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file: rows, invalid, quality failures, NULL labels, repeats."""
    return profile.capture_file_quality(flows(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored label spellings with their canonical key and row counts."""
    return profile.label_variants(flows(spark, data_dir))


def repeated_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows delivered more than once, with label versions and arrival span."""
    return profile.repeated_flow_report(flows(spark, data_dir))


def hourly_label_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and bytes per UTC hour of flow start and label."""
    return profile.hourly_label_traffic(flows(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file, flows arriving over an hour late and the worst delay."""
    return profile.late_arrival_report(flows(spark, data_dir))


def attack_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last flow start per attack class and UTC day."""
    return profile.attack_time_windows(flows(spark, data_dir))


def port_label_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flows per port and label with the label's share of the port."""
    return profile.port_label_matrix(flows(spark, data_dir))


def approx_distinct_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct destination ports per label over valid flows."""
    return profile.approx_distinct_ports(flows(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of flow duration per label."""
    return profile.approx_duration_quantiles(flows(spark, data_dir))


def heavy_hitter_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports carrying at least one percent of all flows."""
    return profile.heavy_hitter_ports(flows(spark, data_dir))


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cut-off in each feature that best tells malicious from benign flows."""
    return features.feature_separation(flows(spark, data_dir), work_dir(spark, "feature-separation"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of features, to find those that repeat another."""
    return features.feature_correlations(flows(spark, data_dir))


def port_flood_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a port gets far more flows than is usual for it."""
    return traffic.port_flood_bursts(flows(spark, data_dir))


def traffic_pattern_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How malicious each combination of duration, packet rate and TCP flags is."""
    return traffic.traffic_patterns(flows(spark, data_dir))


def sensor_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per sensor and traffic class."""
    return traffic.sensor_label_mix(flows(spark, data_dir), tables.capture_files(spark, data_dir))


# -- reference SQL (DuckDB) ------------------------------------------------------

_VALID = "(label IS NOT NULL AND dst_port IS NOT NULL AND flow_duration IS NOT NULL AND dst_port BETWEEN 0 AND 65535)"
_QUALITY = (
    "(flow_duration IS NOT NULL AND fwd_packets IS NOT NULL AND bwd_packets IS NOT NULL"
    " AND coalesce(dst_port BETWEEN 0 AND 1000000, false)"
    " AND coalesce(fwd_bytes BETWEEN 0 AND 100000000, false)"
    " AND coalesce(bwd_bytes BETWEEN 0 AND 100000000, false)"
    " AND NOT coalesce(lower(label) LIKE '%test%', false) AND NOT coalesce(lower(capture_file) LIKE '%test%', false))"
)
_CANONICAL = "upper(trim(regexp_replace(label, '[\\s\\pZ\\x{85}]+', ' ', 'g')))"
_HOUR_MICROS = 3_600_000_000


def _nonfinite_part(f: str, dbl: bool) -> str:
    nan = f"count_if(isnan({f}))" if dbl else "0"
    inf = f"count_if(isinf({f}))" if dbl else "0"
    neg = f"count_if({f} < 0 AND NOT isnan({f}) AND NOT isinf({f}))" if dbl else f"count_if({f} < 0)"
    return (
        f"SELECT '{f}' AS feature, count_if({f} IS NULL) AS nulls, CAST({nan} AS BIGINT) AS nans, "
        f"CAST({inf} AS BIGINT) AS infinities, {neg} AS negatives FROM flow_records"
    )


def _profile_part(f: str, dbl: bool) -> str:
    fin = f"CASE WHEN NOT isnan({f}) AND NOT isinf({f}) THEN CAST({f} AS DOUBLE) END" if dbl else f"CAST({f} AS DOUBLE)"
    bad = f"count_if({f} IS NOT NULL AND (isnan({f}) OR isinf({f})))" if dbl else "CAST(0 AS BIGINT)"
    return (
        f"SELECT label, '{f}' AS feature, count_if({f} IS NULL) AS nulls, {bad} AS non_finite, "
        f"count({fin}) AS finite_count, avg({fin}) AS mean, stddev_pop({fin}) AS std, "
        f"min({fin}) AS min, max({fin}) AS max FROM flow_records GROUP BY label"
    )


def _build(fn) -> str:
    from flowscope.schema import DOUBLE_FEATURES, FEATURE_NAMES

    return "\nUNION ALL\n".join(fn(f, f in DOUBLE_FEATURES) for f in FEATURE_NAMES)


NONFINITE_VALUE_REPORT_SQL = _build(_nonfinite_part)

FEATURE_PROFILE_BY_LABEL_SQL = _build(_profile_part)

CAPTURE_FILE_QUALITY_SQL = f"""
SELECT capture_file, count(*) AS rows, count_if(NOT coalesce({_VALID}, false)) AS invalid_rows,
       count_if(NOT coalesce({_QUALITY}, false)) AS quality_failed_rows,
       count_if(label IS NULL) AS null_label_rows, count(*) - count(DISTINCT flow_id) AS repeated_rows
FROM flow_records GROUP BY capture_file
"""

LABEL_VARIANTS_SQL = f"""
SELECT label, {_CANONICAL} AS label_key, count(*) AS rows FROM flow_records WHERE label IS NOT NULL GROUP BY label
"""

REPEATED_FLOW_REPORT_SQL = """
SELECT flow_id, count(*) AS deliveries,
       count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) AS label_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM flow_records GROUP BY flow_id HAVING count(*) > 1
"""

HOURLY_LABEL_TRAFFIC_SQL = f"""
SELECT make_timestamp(epoch_us(flow_start) // {_HOUR_MICROS} * {_HOUR_MICROS}) AS hour_start, label,
       count(*) AS flows, CAST(sum(coalesce(fwd_bytes, 0) + coalesce(bwd_bytes, 0)) AS BIGINT) AS total_bytes
FROM flow_records WHERE flow_start IS NOT NULL GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT capture_file, count(*) AS rows, count_if(delay > 3600000000) AS late_rows,
       CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM (SELECT capture_file, epoch_us(ingested_at) - epoch_us(flow_start) - flow_duration AS delay FROM flow_records)
GROUP BY capture_file
"""

ATTACK_TIME_WINDOWS_SQL = f"""
SELECT label_key, CAST(make_timestamp(epoch_us(flow_start)) AS DATE) AS day, count(*) AS flows,
       min(flow_start) AS first_start, max(flow_start) AS last_start
FROM (SELECT {_CANONICAL} AS label_key, flow_start FROM flow_records
      WHERE label IS NOT NULL AND flow_start IS NOT NULL)
WHERE label_key <> 'BENIGN' GROUP BY 1, 2
"""

PORT_LABEL_MATRIX_SQL = f"""
SELECT dst_port, label, count, count / sum(count) OVER (PARTITION BY dst_port) AS port_share
FROM (SELECT dst_port, label, count(*) AS count FROM flow_records WHERE {_VALID} GROUP BY 1, 2)
"""

HEAVY_HITTER_PORTS_SQL = """
SELECT dst_port, count(*) AS approx_count FROM flow_records WHERE dst_port IS NOT NULL GROUP BY dst_port
HAVING count(*) >= 0.01 * (SELECT count(*) FROM flow_records)
"""


def _separation_part(f: str, dbl: bool) -> str:
    finite = f"isfinite({f})" if dbl else f"{f} IS NOT NULL"
    return f"""
SELECT '{f}' AS feature, max(abs(m - b)) AS separation FROM (
  SELECT sum(sum(bad)) OVER w / sum(sum(bad)) OVER () AS m, sum(sum(1 - bad)) OVER w / sum(sum(1 - bad)) OVER () AS b
  FROM (SELECT CAST({f} AS DOUBLE) AS v, CAST(label <> 'BENIGN' AS INTEGER) AS bad FROM flow_records WHERE label IS NOT NULL AND {finite})
  GROUP BY v WINDOW w AS (ORDER BY v))
"""


#: Only the separation: several cut-offs can reach it.
FEATURE_SEPARATION_SQL = _build(_separation_part)

PORT_FLOOD_BURSTS_SQL = """
WITH rows AS (SELECT dst_port, epoch_us(flow_start) // 600000000 AS w, CAST(coalesce(label <> 'BENIGN', false) AS INTEGER) AS bad
              FROM flow_records WHERE dst_port IS NOT NULL AND flow_start IS NOT NULL),
     every AS (SELECT dst_port, w FROM (SELECT DISTINCT dst_port FROM rows),
                      (SELECT unnest(generate_series(min(w), max(w))) AS w FROM rows)),
     counts AS (SELECT dst_port, w, count(bad) AS c, coalesce(sum(bad), 0) AS bad
                FROM every LEFT JOIN rows USING (dst_port, w) GROUP BY ALL),
     flooded AS (SELECT *, w - row_number() OVER (PARTITION BY dst_port ORDER BY w) AS run
                 FROM (SELECT *, avg(c) OVER p + 3 * stddev_pop(c) OVER p AS usual FROM counts WINDOW p AS (PARTITION BY dst_port))
                 WHERE c >= 3 AND c > usual)
SELECT dst_port, make_timestamp(min(w) * 600000000) AS burst_start, make_timestamp((max(w) + 1) * 600000000) AS burst_end,
       CAST(sum(c) AS BIGINT) AS flows, max(c) AS peak_flows, CAST(sum(bad) AS BIGINT) AS malicious_flows
FROM flooded GROUP BY dst_port, run
"""


def _band(c: str) -> str:
    powers = ", ".join(str(10**n) for n in range(19))
    return f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN coalesce(list_max(list_filter([{powers}], lambda p: p <= {c})), 0) END"


TRAFFIC_PATTERN_REPORT_SQL = f"""
SELECT CAST({_band("flow_duration")} AS BIGINT) AS duration_band, CAST({_band("flow_packets_s")} AS BIGINT) AS packet_rate_band,
       concat_ws('+', {", ".join(f"CASE WHEN {x}_flag_count > 0 THEN '{x.upper()}' END" for x in traffic.FLAGS)}) AS flags,
       count(*) AS flows, count_if(label <> 'BENIGN') AS malicious_flows, count_if(label <> 'BENIGN') / count(*) AS malicious_share
FROM flow_records WHERE label IS NOT NULL GROUP BY 1, 2, 3
"""

SENSOR_LABEL_MIX_SQL = f"""
SELECT sensor, {_CANONICAL} AS label_key, count(*) AS flows
FROM flow_records LEFT JOIN (SELECT DISTINCT file_name, sensor FROM capture_files) ON file_name = capture_file GROUP BY 1, 2
"""
