"""Jobs over the typed flow table: filters, flags, frequency tables, top-k,
previews, samples, byte ratios and per-label signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope.operators import explore, quality, signals
from flowscope.plans.common import flows, materialise, out, output_dir, small_result
from flowscope.sources import delimited, sinks

PREVIEW_COLUMNS = ["flow_id", "ingested_at", "dst_port", "flow_duration", "label"]


# -- filters and flags -------------------------------------------------------

def valid_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows with a label, a destination port in 0..65535 and a duration."""
    return quality.valid_flows(flows(spark, data_dir)).select(*PREVIEW_COLUMNS)


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows whose duration and both packet counts are present."""
    kept = quality.require_keys(flows(spark, data_dir))
    return kept.select("flow_id", "ingested_at", "flow_duration", "fwd_packets", "bwd_packets")


def require_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows whose port (0..1e6) and byte totals (0..1e8) are plausible."""
    kept = quality.require_ranges(flows(spark, data_dir))
    return kept.select("flow_id", "ingested_at", "dst_port", "fwd_bytes", "bwd_bytes")


def drop_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows whose label and capture file do not mention 'test' in any case."""
    return quality.drop_rows_containing(flows(spark, data_dir)).select("flow_id", "ingested_at", "label")


QUALITY_FILTER_COLUMNS = ["flow_id", "ingested_at", "label", "dst_port", "flow_duration", "fwd_bytes", "bwd_bytes"]


def quality_filter(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All quality rules at once; writes the passing rows with every column."""
    base = output_dir(spark, "quality_filter", out_dir)
    passing = materialise(quality.quality_filter(flows(spark, data_dir)), out(base, "filtered"))
    return passing.select(*QUALITY_FILTER_COLUMNS)


def flag_malicious(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow with ``is_malicious`` (0 only for the exact benign label)."""
    flagged = quality.flag_malicious(flows(spark, data_dir))
    return flagged.select("flow_id", "ingested_at", "label", "is_malicious")


# -- byte ratios -------------------------------------------------------------

def byte_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-to-backward byte ratio of every flow (zero denominator -> 1)."""
    df = signals.safe_ratio(flows(spark, data_dir))
    return df.select("flow_id", "ingested_at", "fwd_bytes", "bwd_bytes", "ratio")


def ratio_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flow's byte ratio and its bucket: ZERO, LO, MID or HI."""
    df = signals.bucketize_ratio(signals.safe_ratio(flows(spark, data_dir)))
    return df.select("flow_id", "ingested_at", "ratio", "bucket")


def ratio_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per byte-ratio bucket over the unfiltered table."""
    return signals.ratio_bucket_counts(flows(spark, data_dir))


def ratio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forward packet count: count and mean, min, max of the byte ratio."""
    return signals.ratio_summary(flows(spark, data_dir))


def ratio_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact label (NULL is a group): count and mean, min, max of the byte
    ratio - how transfer direction differs between benign and attack flows."""
    return signals.ratio_summary(flows(spark, data_dir), key="label")


# -- frequency tables and top-k ----------------------------------------------

def port_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per destination port, most frequent first, ties by port."""
    return explore.value_counts(flows(spark, data_dir), "dst_port", "asc")


def packet_count_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of forward and backward packet counts, stacked."""
    df = flows(spark, data_dir)
    parts = []
    for col in ("fwd_packets", "bwd_packets"):
        counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
        parts.append(counts.select(F.lit(col).alias("column_name"), F.col(col).alias("value"), "count"))
    stacked = parts[0].unionByName(parts[1])
    return stacked.orderBy("column_name", F.desc("count"), F.asc_nulls_last("value"))


def label_frequency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid flows per exact label, most frequent first; written as one CSV."""
    base = output_dir(spark, "label_frequency", out_dir)
    freq = explore.value_counts(quality.valid_flows(flows(spark, data_dir)), "label", "asc")
    freq = small_result(freq, out(base, "freq_label_table"))
    sinks.write_csv_report(freq, out(base, "freq_label"))
    return freq


def distinct_port_packet_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct (port, forward packets), ordered as 'port,packets' text."""
    base = output_dir(spark, "distinct_port_packet_pairs", out_dir)
    pairs = explore.distinct_pairs(flows(spark, data_dir), ["dst_port", "fwd_packets"])
    pairs = small_result(pairs, out(base, "pairs_table"))
    sinks.write_csv_report(pairs, out(base, "skinny_dstport_totalfwdpkts"))
    return pairs


def skinny_port_label(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every flow's (port, label), duplicates kept, sorted as text; written as TSV."""
    base = output_dir(spark, "skinny_port_label", out_dir)
    skinny = explore.skinny_table(flows(spark, data_dir), ["dst_port", "label"])
    sinks.write_delimited(skinny, out(base, "skinny"), sep="\t", header=True)
    return skinny


def ranked_top_ports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 20 ports of valid flows with count and a unique rank; one CSV."""
    base = output_dir(spark, "ranked_top_ports", out_dir)
    top = explore.ranked_top(quality.valid_flows(flows(spark, data_dir)), "dst_port", 20)
    top = small_result(top, out(base, "top_ports_table"))
    sinks.write_csv_report(top, out(base, "top_ports"))
    return top


def top_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent destination ports (NULL is a value, sorted last)."""
    return explore.top_values(flows(spark, data_dir), "dst_port", 10, "asc")


def top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent exact labels over all flows."""
    return explore.top_values(flows(spark, data_dir), "label", 10, "asc")


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty flows in (flow_id, ingested_at) order."""
    return explore.head_rows(flows(spark, data_dir), 20, ["flow_id", "ingested_at"], PREVIEW_COLUMNS)


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last five flows in (flow_id, ingested_at) order, ascending."""
    return explore.tail_rows(flows(spark, data_dir), 5, ["flow_id", "ingested_at"], PREVIEW_COLUMNS)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the flow table."""
    return explore.table_shape(flows(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of 1,000 flows; written as one CSV with header."""
    base = output_dir(spark, "sample_rows", out_dir)
    sample = small_result(explore.sample_rows(flows(spark, data_dir), n, seed), out(base, "sample_table"))
    sinks.write_csv_report(sample, out(base, "sample1k"))
    return sample.select("flow_id", "ingested_at", "dst_port", "label")


# -- benign versus malicious -------------------------------------------------

def _valid_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_malicious(quality.valid_flows(flows(spark, data_dir)))


def flow_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Duration mean, sample deviation, max and min per malicious flag."""
    base = output_dir(spark, "flow_summary", out_dir)
    summary = small_result(signals.flow_summary(_valid_flagged(spark, data_dir)), out(base, "flow_summary_table"))
    sinks.write_csv_report(summary, out(base, "flow_summary"))
    return summary


def duration_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows and the Pearson correlation of duration with the flag."""
    return signals.label_correlation(_valid_flagged(spark, data_dir))


# -- per-label signals over quality rows -------------------------------------

def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.label_signals(quality.quality_filter(flows(spark, data_dir)))


def label_signals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-label duration and byte-rate statistics; written as TSV."""
    base = output_dir(spark, "label_signals", out_dir)
    sig = small_result(_signals(spark, data_dir), out(base, "signals_table"))
    sinks.write_delimited(sig.coalesce(1), out(base, "signals"), sep="\t", header=True)
    return sig


PACKET_METRICS = ("fwd_packets", "bwd_packets", "flow_packets_s", "flow_duration", "flow_bytes_s")


def label_packet_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation per label of packet counts and packet rate, next to
    those of duration and byte rate, over quality-filtered flows."""
    found = signals.label_signals(quality.quality_filter(flows(spark, data_dir)), PACKET_METRICS)
    return found.select("label", "count", *(f"{metric}_{stat}" for metric in PACKET_METRICS for stat in ("mean", "std")))


def outlier_label_flags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labels whose max byte rate is more than 3 deviations above the mean."""
    base = output_dir(spark, "outlier_label_flags", out_dir)
    flagged = small_result(signals.flag_outlier_groups(_signals(spark, data_dir)), out(base, "signals_table"))
    sinks.write_delimited(flagged.coalesce(1), out(base, "signals_outliers"), sep="\t", header=True)
    return flagged.select("label", "flow_bytes_s_mean", "flow_bytes_s_std", "flow_bytes_s_max", "outlier_flag")


def ranked_signals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The signal table ordered by mean byte rate, highest first."""
    base = output_dir(spark, "ranked_signals", out_dir)
    ranked = small_result(signals.rank_signals(_signals(spark, data_dir)), out(base, "signals_table"))
    sinks.write_delimited(ranked.coalesce(1), out(base, "signals_ranked"), sep="\t", header=True)
    return ranked


def flow_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single flows more than 3 deviations above their label's mean byte rate."""
    return signals.flow_zscore_outliers(flows(spark, data_dir))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, byte-rate statistics after repeated 3-sigma trimming."""
    return signals.iterative_outlier_trim(flows(spark, data_dir))


# -- report writers ------------------------------------------------------------

def write_report_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the label frequency table as exactly one CSV file and read it back."""
    base = output_dir(spark, "write_report_csv", out_dir)
    freq = explore.value_counts(flows(spark, data_dir), "label", "asc")
    target = out(base, "freq_label")
    sinks.write_csv_report(freq, target)
    schema = T.StructType([T.StructField("label", T.StringType()), T.StructField("count", T.LongType())])
    return delimited.read_csv(spark, target, sep=",", schema=schema, header=True, multi_line=True)


WRITE_DELIMITED_COLUMNS = ["flow_id", "dst_port", "flow_duration", "fwd_bytes", "bwd_bytes", "label"]


def write_delimited_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write flow columns as TSV with a header and read them back unchanged."""
    base = output_dir(spark, "write_delimited_table", out_dir)
    df = flows(spark, data_dir).select(*WRITE_DELIMITED_COLUMNS)
    target = out(base, "flows_tsv")
    sinks.write_delimited(df, target, sep="\t", header=True)
    return delimited.read_tsv(spark, target, header=True, schema=df.schema, multi_line=True)


def write_text_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The port frequency table as fixed-width lines '%7d %s', one text file."""
    base = output_dir(spark, "write_text_report", out_dir)
    freq = explore.value_counts(flows(spark, data_dir), "dst_port", "text_desc")
    port_text = F.coalesce(F.col("dst_port").cast("string"), F.lit(""))
    lines = freq.select(F.format_string("%7d %s", F.col("count"), port_text).alias("line"))
    lines = small_result(lines, out(base, "lines_table"))
    sinks.write_lines(lines, out(base, "freq_dst_port"), single_file=True, col="line")
    return lines


# -- reference SQL (DuckDB) ------------------------------------------------------
# Each statement states a job's result over the tables registered as views.

_VALID = (
    "label IS NOT NULL AND dst_port IS NOT NULL AND flow_duration IS NOT NULL AND dst_port BETWEEN 0 AND 65535"
)
_QUALITY = (
    "flow_duration IS NOT NULL AND fwd_packets IS NOT NULL AND bwd_packets IS NOT NULL"
    " AND coalesce(dst_port BETWEEN 0 AND 1000000, false)"
    " AND coalesce(fwd_bytes BETWEEN 0 AND 100000000, false)"
    " AND coalesce(bwd_bytes BETWEEN 0 AND 100000000, false)"
    " AND NOT coalesce(lower(label) LIKE '%test%', false) AND NOT coalesce(lower(capture_file) LIKE '%test%', false)"
)
_RATIO = (
    "CAST(coalesce(fwd_bytes, 0) AS DOUBLE) / CASE WHEN coalesce(bwd_bytes, 0) = 0 THEN 1 ELSE coalesce(bwd_bytes, 0) END"
)
_FLAG = "CAST(CASE WHEN label IS NULL OR label = 'BENIGN' THEN 0 ELSE 1 END AS INTEGER)"
_FINITE0 = "CASE WHEN {c} IS NULL OR isnan({c}) OR isinf({c}) THEN 0 ELSE {c} END"

VALID_FLOWS_SQL = f"SELECT flow_id, ingested_at, dst_port, flow_duration, label FROM flow_records WHERE {_VALID}"

REQUIRE_KEYS_SQL = """
SELECT flow_id, ingested_at, flow_duration, fwd_packets, bwd_packets FROM flow_records
WHERE flow_duration IS NOT NULL AND fwd_packets IS NOT NULL AND bwd_packets IS NOT NULL
"""

REQUIRE_RANGES_SQL = """
SELECT flow_id, ingested_at, dst_port, fwd_bytes, bwd_bytes FROM flow_records
WHERE dst_port BETWEEN 0 AND 1000000 AND fwd_bytes BETWEEN 0 AND 100000000 AND bwd_bytes BETWEEN 0 AND 100000000
"""

DROP_TEST_ROWS_SQL = """
SELECT flow_id, ingested_at, label FROM flow_records
WHERE NOT coalesce(lower(label) LIKE '%test%', false) AND NOT coalesce(lower(capture_file) LIKE '%test%', false)
"""

QUALITY_FILTER_SQL = f"""
SELECT flow_id, ingested_at, label, dst_port, flow_duration, fwd_bytes, bwd_bytes FROM flow_records WHERE {_QUALITY}
"""

FLAG_MALICIOUS_SQL = f"SELECT flow_id, ingested_at, label, {_FLAG} AS is_malicious FROM flow_records"

BYTE_RATIO_SQL = f"SELECT flow_id, ingested_at, fwd_bytes, bwd_bytes, {_RATIO} AS ratio FROM flow_records"

_BUCKET = "CASE WHEN ratio = 0 THEN 'ZERO' WHEN ratio < 0.5 THEN 'LO' WHEN ratio < 2 THEN 'MID' ELSE 'HI' END"

RATIO_BUCKETS_SQL = f"""
SELECT flow_id, ingested_at, ratio, {_BUCKET} AS bucket
FROM (SELECT flow_id, ingested_at, {_RATIO} AS ratio FROM flow_records)
"""

RATIO_BUCKET_COUNTS_SQL = f"""
SELECT {_BUCKET} AS bucket, count(*) AS count FROM (SELECT {_RATIO} AS ratio FROM flow_records) GROUP BY 1
"""

RATIO_SUMMARY_BY_LABEL_SQL = f"""
SELECT label, count(*) AS count, round(avg(ratio), 3) AS ratio_mean,
       round(min(ratio), 3) AS ratio_min, round(max(ratio), 3) AS ratio_max
FROM (SELECT label, {_RATIO} AS ratio FROM flow_records) GROUP BY label
"""

RATIO_SUMMARY_SQL = f"""
SELECT fwd_packets, count(*) AS count, round(avg(ratio), 3) AS ratio_mean,
       round(min(ratio), 3) AS ratio_min, round(max(ratio), 3) AS ratio_max
FROM (SELECT fwd_packets, {_RATIO} AS ratio FROM flow_records) GROUP BY fwd_packets
"""

PORT_FREQUENCY_SQL = """
SELECT dst_port, count(*) AS count FROM flow_records GROUP BY dst_port ORDER BY count DESC, dst_port ASC NULLS LAST
"""

PACKET_COUNT_FREQUENCY_SQL = """
SELECT * FROM (
  SELECT 'fwd_packets' AS column_name, fwd_packets AS value, count(*) AS count FROM flow_records GROUP BY fwd_packets
  UNION ALL
  SELECT 'bwd_packets', bwd_packets, count(*) FROM flow_records GROUP BY bwd_packets
) ORDER BY column_name, count DESC, value ASC NULLS LAST
"""

LABEL_FREQUENCY_SQL = f"""
SELECT label, count(*) AS count FROM flow_records WHERE {_VALID} GROUP BY label ORDER BY count DESC, label
"""

DISTINCT_PORT_PACKET_PAIRS_SQL = """
SELECT dst_port, fwd_packets FROM (SELECT DISTINCT dst_port, fwd_packets FROM flow_records)
ORDER BY coalesce(CAST(dst_port AS VARCHAR), '') || ',' || coalesce(CAST(fwd_packets AS VARCHAR), '')
"""

SKINNY_PORT_LABEL_SQL = """
SELECT dst_port, label FROM flow_records ORDER BY CAST(dst_port AS VARCHAR) ASC NULLS FIRST, label ASC NULLS FIRST
"""

RANKED_TOP_PORTS_SQL = f"""
SELECT dst_port, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT dst_port, count, row_number() OVER (ORDER BY count DESC, dst_port) AS rank
  FROM (SELECT dst_port, count(*) AS count FROM flow_records WHERE {_VALID} GROUP BY dst_port)
) WHERE rank <= 20 ORDER BY rank
"""

TOP_PORTS_SQL = """
SELECT dst_port, count(*) AS count FROM flow_records GROUP BY dst_port
ORDER BY count DESC, dst_port ASC NULLS LAST LIMIT 10
"""

TOP_LABELS_SQL = """
SELECT label, count(*) AS count FROM flow_records GROUP BY label ORDER BY count DESC, label ASC NULLS LAST LIMIT 10
"""

HEAD_ROWS_SQL = """
SELECT flow_id, ingested_at, dst_port, flow_duration, label FROM flow_records ORDER BY flow_id, ingested_at LIMIT 20
"""

TAIL_ROWS_SQL = """
SELECT * FROM (
  SELECT flow_id, ingested_at, dst_port, flow_duration, label FROM flow_records
  ORDER BY flow_id DESC, ingested_at DESC LIMIT 5
) ORDER BY flow_id, ingested_at
"""

TABLE_SHAPE_SQL = """
SELECT count(*) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'flow_records') AS INTEGER) AS column_count
FROM flow_records
"""

FLOW_SUMMARY_SQL = f"""
SELECT {_FLAG} AS is_malicious, avg(flow_duration) AS mean_flow_duration,
       stddev_samp(flow_duration) AS stddev_flow_duration, max(flow_duration) AS max_flow_duration,
       min(flow_duration) AS min_flow_duration
FROM flow_records WHERE {_VALID} GROUP BY 1
"""

DURATION_LABEL_CORRELATION_SQL = f"""
SELECT count(*) AS rows,
       covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) AS correlation
FROM (SELECT CAST(flow_duration AS DOUBLE) AS x, CAST({_FLAG} AS DOUBLE) AS y FROM flow_records WHERE {_VALID})
"""

_SIGNALS = f"""
SELECT label, count(*) AS count,
       round(avg(d), 3) AS flow_duration_mean, round(stddev_pop(d), 3) AS flow_duration_std,
       round(min(d), 1) AS flow_duration_min, round(max(d), 1) AS flow_duration_max,
       round(avg(b), 3) AS flow_bytes_s_mean, round(stddev_pop(b), 3) AS flow_bytes_s_std,
       round(min(b), 1) AS flow_bytes_s_min, round(max(b), 1) AS flow_bytes_s_max
FROM (SELECT label, CAST(coalesce(flow_duration, 0) AS DOUBLE) AS d, {_FINITE0.format(c="flow_bytes_s")} AS b
      FROM flow_records WHERE {_QUALITY})
GROUP BY label
"""

LABEL_SIGNALS_SQL = _SIGNALS

_FINITE_METRIC = "CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN {c} ELSE 0 END"
LABEL_PACKET_RATES_SQL = f"""
SELECT label, count(*) AS count, {", ".join(
    f"round({fn}({_FINITE_METRIC.format(c=c)}), 3) AS {c}_{stat}" for c in PACKET_METRICS for fn, stat in (("avg", "mean"), ("stddev_pop", "std"))
)}
FROM flow_records WHERE {_QUALITY} GROUP BY label
"""

SIGNALS_WITH_FLAG_SQL = f"""
SELECT *, CASE WHEN flow_bytes_s_std > 0 AND (flow_bytes_s_max - flow_bytes_s_mean) / flow_bytes_s_std > 3
               THEN 'YES' ELSE 'NO' END AS outlier_flag
FROM ({_SIGNALS})
"""

OUTLIER_LABEL_FLAGS_SQL = f"""
SELECT label, flow_bytes_s_mean, flow_bytes_s_std, flow_bytes_s_max, outlier_flag FROM ({SIGNALS_WITH_FLAG_SQL})
"""

RANKED_SIGNALS_SQL = f"SELECT * FROM ({_SIGNALS}) ORDER BY flow_bytes_s_mean DESC, label ASC NULLS FIRST"

FLOW_ZSCORE_OUTLIERS_SQL = f"""
WITH r AS (SELECT flow_id, ingested_at, label, {_FINITE0.format(c="flow_bytes_s")} AS v
           FROM flow_records WHERE label IS NOT NULL),
     s AS (SELECT label, avg(v) AS m, stddev_pop(v) AS sd FROM r GROUP BY label)
SELECT r.flow_id, r.ingested_at, r.label, r.v, (r.v - s.m) / s.sd AS z
FROM r JOIN s USING (label) WHERE s.sd > 0 AND (r.v - s.m) / s.sd > 3
"""

WRITE_REPORT_CSV_SQL = """
SELECT label, count(*) AS count FROM flow_records GROUP BY label ORDER BY count DESC, label ASC NULLS LAST
"""

WRITE_DELIMITED_TABLE_SQL = "SELECT flow_id, dst_port, flow_duration, fwd_bytes, bwd_bytes, label FROM flow_records"

WRITE_TEXT_REPORT_SQL = """
SELECT printf('%7d %s', count, coalesce(CAST(dst_port AS VARCHAR), '')) AS line
FROM (SELECT dst_port, count(*) AS count FROM flow_records GROUP BY dst_port)
ORDER BY count DESC, coalesce(CAST(dst_port AS VARCHAR), '') DESC
"""
