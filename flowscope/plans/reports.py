"""The four report jobs. Each reads the tables once, shares narrow persisted
inputs between its branches, writes every side output, and returns its main
result."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.operators import clusters as C
from flowscope.operators import explore, lines as L, quality, signals, strings
from flowscope.plans import clusters as cluster_jobs
from flowscope.plans import flows as flow_jobs
from flowscope.plans.common import materialise, out, output_dir
from flowscope.sources import sinks, tables
from flowscope.sources.delimited import read_text_lines

FREQ_FORMAT = "%7d %s"


def _freq_lines(freq: DataFrame, col: str) -> DataFrame:
    text = F.coalesce(F.col(col).cast("string"), F.lit(""))
    return freq.select(F.format_string(FREQ_FORMAT, F.col("count"), text).alias("value"))


def traffic_report(spark: SparkSession, input_dir: str, output_location: str | None = None) -> DataFrame:
    """Validate flows, count labels, rank the top 20 ports, summarise duration
    for benign versus malicious flows, and report shape and correlation.

    Writes ``shape``, ``freq_label``, ``top_ports``, ``flow_summary`` and
    ``correlation`` (one CSV file each) under ``output_location``; returns the
    flow summary. The three-column valid projection is persisted once and
    shared by every branch."""
    base = output_dir(spark, "traffic_report", output_location)
    df = tables.flow_records(spark, input_dir)
    sinks.write_csv_report(explore.table_shape(df), out(base, "shape"))
    return _report_traffic(quality.valid_flows(df).select("label", "dst_port", "flow_duration"), base)


#: Header names of the three columns that the traffic report needs.
RAW_COLUMNS = {"label": "Label", "dst_port": "Destination Port", "flow_duration": "Flow Duration"}


def raw_file_traffic_report(spark: SparkSession, input_path: str, output_location: str | None = None) -> DataFrame:
    """The traffic report straight from a folder of delivered text files.

    Comma files (``.csv``) and tab files (``.tsv``), also compressed ones, may
    have their columns in any order and white space around the names. Ports
    and durations that aren't whole numbers count as missing. Writes the same
    tables as ``traffic_report``, with the records and columns read as
    ``shape``; returns the flow summary."""
    base = output_dir(spark, "raw_file_traffic_report", output_location)
    raw = read_text_lines(spark, input_path)
    # one row for each file, written so that its size is known before the join
    positions = materialise(L.header_positions(raw, RAW_COLUMNS), out(base, "header_positions"))
    records = L.named_columns(raw, positions, RAW_COLUMNS)
    numbers = {name: L.whole_number(F.col(name)) for name in ("dst_port", "flow_duration")}
    records = materialise(records.select("label", *(c.alias(name) for name, c in numbers.items())), out(base, "records"))
    shape = records.agg(F.count("*").alias("rows"))
    width = positions.agg(F.coalesce(F.max("_width"), F.lit(0))).first()[0]
    sinks.write_csv_report(shape.withColumn("columns", F.lit(width)), out(base, "shape"))
    return _report_traffic(quality.valid_flows(records), base)


def _report_traffic(valid: DataFrame, base: str) -> DataFrame:
    """Write label counts, top ports, the duration summary and the correlation
    of valid flows (label, dst_port, flow_duration); return the summary."""
    valid = quality.flag_malicious(valid).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_csv_report(explore.value_counts(valid, "label", "asc"), out(base, "freq_label"))
        sinks.write_csv_report(explore.ranked_top(valid, "dst_port", 20), out(base, "top_ports"))
        summary = materialise(signals.flow_summary(valid), out(base, "flow_summary_table"))
        sinks.write_csv_report(summary, out(base, "flow_summary"))
        sinks.write_csv_report(signals.label_correlation(valid), out(base, "correlation"))
    finally:
        valid.unpersist()
    return summary


def exploration_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Sample, frequency tables, top ports, distinct pairs, header search and a
    preview; returns the destination-port frequency table (count descending,
    ties by the port's text descending, NULL last)."""
    base = output_dir(spark, "exploration_report", out_dir)
    df = tables.flow_records(spark, data_dir)
    sinks.write_csv_report(explore.sample_rows(df, 1000, seed), out(base, "sample1k"))
    narrow = df.select("flow_id", "ingested_at", "dst_port", "fwd_packets", "bwd_packets", "flow_duration", "label")
    narrow = narrow.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        port_freq = explore.value_counts(narrow, "dst_port", "text_desc")
        sinks.write_lines(_freq_lines(port_freq, "dst_port"), out(base, "freq_dst_port"), single_file=True)
        for col, name in (("fwd_packets", "freq_total_fwd_pkts"), ("bwd_packets", "freq_total_bwd_pkts")):
            sinks.write_lines(_freq_lines(explore.value_counts(narrow, col, "text_desc"), col), out(base, name), single_file=True)
        top = explore.top_values(narrow, "dst_port", 10, "text_desc")
        sinks.write_lines(_freq_lines(top, "dst_port"), out(base, "top_dst_port_10"), single_file=True)
        pairs = explore.distinct_pairs(narrow, ["dst_port", "fwd_packets"])
        sinks.write_csv_report(pairs, out(base, "skinny_dstport_totalfwdpkts"))
        preview = explore.head_rows(
            narrow.filter(F.coalesce(F.col("dst_port") != 0, F.lit(True))), 5, ["flow_id", "ingested_at"]
        )
        sinks.write_csv_report(preview, out(base, "grep_v_dstport0_preview"))
        sinks.write_csv_report(port_freq, out(base, "freq_dst_port_table"))
    finally:
        narrow.unpersist()
    header_hits = L.find_columns(tables.flow_lines(spark, data_dir), "destination")
    sinks.write_csv_report(header_hits.orderBy("file_name", "position"), out(base, "grep_i_destination_header"))
    return spark.read.schema("dst_port long, count long").option("header", "true").csv(out(base, "freq_dst_port_table"))


def signal_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean delivered lines, profile the flows, apply the quality rules and
    report per-label duration and byte-rate signals with outlier flags and a
    ranking. Returns the signals with their outlier flag."""
    base = output_dir(spark, "signal_report", out_dir)
    raw = tables.flow_lines(spark, data_dir)
    sinks.write_lines(L.clean_lines(raw).orderBy("file_name", "line_no"), out(base, "cleaned"), col="cleaned")
    preview = L.cleaning_preview(raw).orderBy("file_name", "line_no")
    sinks.write_lines(preview, out(base, "sample_before"), single_file=True, col="before")
    sinks.write_lines(preview, out(base, "sample_after"), single_file=True, col="after")

    df = tables.flow_records(spark, data_dir)
    tsv = {"sep": "\t", "header": True}
    label_freq = explore.value_counts(df, "label", "text_asc")
    sinks.write_delimited(label_freq.coalesce(1), out(base, "freq_label"), **tsv)
    sinks.write_delimited(explore.value_counts(df, "dst_port", "text_asc").coalesce(1), out(base, "freq_port"), **tsv)
    sinks.write_delimited(label_freq.limit(10).coalesce(1), out(base, "top10_label"), **tsv)
    sinks.write_delimited(explore.skinny_table(df, ["dst_port", "label"]), out(base, "skinny"), **tsv)
    filtered = materialise(quality.quality_filter(df), out(base, "filtered"))

    sinks.write_csv_report(signals.ratio_bucket_counts(df).orderBy("bucket"), out(base, "ratio_buckets"))
    sinks.write_csv_report(signals.ratio_summary(df).orderBy("fwd_packets"), out(base, "ratio_summary"))
    profiles = {
        "label_prefixes": strings.prefix_frequency(df, "label"),
        "label_suffixes": strings.suffix_frequency(df, "label"),
        "label_case_duplicates": strings.duplicate_clusters(df, "label", "label_lower"),
        "label_lengths": strings.length_distribution(df, "label"),
    }
    for name, table in profiles.items():
        sinks.write_csv_report(table, out(base, name))

    sig = materialise(signals.label_signals(filtered), out(base, "signals_table"))
    sinks.write_delimited(sig.coalesce(1), out(base, "signals"), **tsv)
    flagged = signals.flag_outlier_groups(sig)
    sinks.write_delimited(flagged.coalesce(1), out(base, "signals_outliers"), **tsv)
    sinks.write_delimited(signals.rank_signals(sig).coalesce(1), out(base, "signals_ranked"), **tsv)
    return flagged


def cluster_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_count: int = 3, k: int = 30) -> DataFrame:
    """Cluster flows by duration, keep clusters of at least ``min_count`` flows,
    compare top labels and summarise forward bytes per cluster. Returns the
    cluster outcomes; every intermediate is written."""
    base = output_dir(spark, "cluster_report", out_dir)
    df = tables.flow_records(spark, data_dir)
    narrow = df.select("flow_duration", "label", "fwd_bytes").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tsv = {"sep": "\t", "header": False}
        edges = C.build_edges(narrow)
        sinks.write_delimited(edges, out(base, "edges"), **tsv)
        sinks.write_delimited(C.entity_counts(edges), out(base, "entity_counts"), **tsv)
        significant = C.significant_entities(edges, min_count)
        sinks.write_delimited(significant.select(C.LEFT).orderBy(C.LEFT), out(base, "significant_entities"), **tsv)
        thresholded = C.threshold_edges(edges, min_count)
        sinks.write_delimited(thresholded, out(base, "edges_thresholded"), **tsv)
        sinks.write_delimited(C.cluster_sizes(thresholded).orderBy(C.LEFT), out(base, "cluster_sizes"), **tsv)
        sinks.write_text_report(C.top_tokens(thresholded, k), out(base, "top30_clusters"), FREQ_FORMAT, ["count", C.RIGHT])
        sinks.write_text_report(C.top_tokens(edges, k), out(base, "top30_overall"), FREQ_FORMAT, ["count", C.RIGHT])
        diff = C.top_token_diff(thresholded, edges, k)
        sinks.write_lines(diff.orderBy(C.RIGHT), out(base, "diff_top30"), single_file=True, col=C.RIGHT)
        outcomes = C.cluster_outcomes(edges, narrow, min_count=min_count).select(
            F.col(C.LEFT).alias("flow_duration"), "count", "mean", "median"
        )
        target = out(base, "cluster_outcomes")
        sinks.write_table(outcomes, target)
        sinks.write_delimited(spark.read.parquet(target).orderBy("flow_duration"), out(base, "cluster_outcomes_tsv"), **tsv)
    finally:
        narrow.unpersist()
    return spark.read.parquet(target)


# -- reference SQL (DuckDB) ------------------------------------------------------


TRAFFIC_REPORT_SQL = flow_jobs.FLOW_SUMMARY_SQL

EXPLORATION_REPORT_SQL = """
SELECT dst_port, count(*) AS count FROM flow_records GROUP BY dst_port
ORDER BY count DESC, coalesce(CAST(dst_port AS VARCHAR), '') DESC
"""

SIGNAL_REPORT_SQL = flow_jobs.SIGNALS_WITH_FLAG_SQL

CLUSTER_REPORT_SQL = cluster_jobs.CLUSTER_OUTCOMES_SQL
