"""Cluster jobs: duration-to-label edges, significant clusters, sizes, top
labels, overlaps and forward-byte outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.operators import clusters as C
from flowscope.operators import explore
from flowscope.plans.common import flows, materialise, out, output_dir, small_result
from flowscope.sources import sinks

MIN_COUNT = 3
TOP_K = 30


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.build_edges(flows(spark, data_dir))


def _as_pair(edges: DataFrame) -> DataFrame:
    return edges.select(F.col(C.LEFT).alias("flow_duration"), F.col(C.RIGHT).alias("label"))


def build_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The duration-to-label edge list; written as tab-separated text."""
    base = output_dir(spark, "build_edges", out_dir)
    edges = materialise(_edges(spark, data_dir), out(base, "edges_table"))
    sinks.write_delimited(edges, out(base, "edges"), sep="\t", header=False)
    return edges


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges per duration, most frequent first."""
    return C.entity_counts(_edges(spark, data_dir)).withColumnRenamed(C.LEFT, "flow_duration")


def significant_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durations with at least three edges."""
    return C.significant_entities(_edges(spark, data_dir), MIN_COUNT).withColumnRenamed(C.LEFT, "flow_duration")


def threshold_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Edges of significant durations (exact match); written as TSV."""
    base = output_dir(spark, "threshold_edges", out_dir)
    kept = materialise(_as_pair(C.threshold_edges(_edges(spark, data_dir), MIN_COUNT)), out(base, "edges_table"))
    sinks.write_delimited(kept, out(base, "edges_thresholded"), sep="\t", header=False)
    return kept


def threshold_edges_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose line contains a significant duration's text as a substring."""
    return _as_pair(C.threshold_edges_substring(_edges(spark, data_dir), MIN_COUNT))


def cluster_sizes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Edges per significant duration; written as TSV."""
    base = output_dir(spark, "cluster_sizes", out_dir)
    sizes = C.significant_entities(_edges(spark, data_dir), MIN_COUNT)
    sizes = materialise(sizes.select(F.col(C.LEFT).alias("flow_duration"), F.col("count").alias("size")), out(base, "sizes_table"))
    sinks.write_delimited(sizes, out(base, "cluster_sizes"), sep="\t", header=False)
    return sizes


def cluster_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of significant duration clusters of each size."""
    sizes = C.significant_entities(_edges(spark, data_dir), MIN_COUNT)
    return sizes.groupBy(F.col("count").alias("size")).agg(F.count(F.lit(1)).alias("clusters"))


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and distinct neighbours of every node of the thresholded graph."""
    return C.graph_nodes(_edges(spark, data_dir), MIN_COUNT)


def _top_lists(edges: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """The most frequent labels of significant durations and of all, stored."""
    lists = {"top_clusters_table": MIN_COUNT, "top_overall_table": 1}
    clusters, overall = (small_result(C.top_tokens(edges, TOP_K, min_count=least), out(base, name)) for name, least in lists.items())
    return clusters, overall


def top_tokens(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The thirty most frequent labels over thresholded and over all edges."""
    base = output_dir(spark, "top_tokens", out_dir)
    top_clusters, top_overall = _top_lists(_edges(spark, data_dir), base)
    sinks.write_text_report(top_clusters, out(base, "top30_clusters"), "%7d %s", ["count", C.RIGHT])
    sinks.write_text_report(top_overall, out(base, "top30_overall"), "%7d %s", ["count", C.RIGHT])
    both = top_clusters.select(F.lit("thresholded").alias("scope"), "*").unionByName(
        top_overall.select(F.lit("all").alias("scope"), "*")
    )
    return both.select("scope", F.col(C.RIGHT).alias("label"), F.col("count").cast("long"), "rank")


def top_token_diff(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labels in the thresholded top thirty but not the overall top thirty."""
    base = output_dir(spark, "top_token_diff", out_dir)
    top_clusters, top_overall = _top_lists(_edges(spark, data_dir), base)
    diff = top_clusters.join(top_overall, C.RIGHT, "left_anti").select(F.col(C.RIGHT).alias("label"))
    sinks.write_lines(diff.orderBy("label"), out(base, "diff_top30"), single_file=True, col="label")
    return diff


def join_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(duration, forward bytes, pairs) of the label join of edges with flows."""
    df = flows(spark, data_dir)
    pairs = C.join_outcomes(C.build_edges(df), df, min_count=MIN_COUNT)
    return pairs.select(F.col(C.LEFT).alias("flow_duration"), "fwd_bytes", "pairs")


def _cluster_outcomes(df: DataFrame) -> DataFrame:
    outcomes = C.cluster_outcomes(C.build_edges(df), df, min_count=MIN_COUNT)
    return outcomes.select(F.col(C.LEFT).alias("flow_duration"), "count", "mean", "median")


def cluster_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per significant duration: count, mean, median forward bytes of the
    label join; written as TSV ordered by duration."""
    base = output_dir(spark, "cluster_outcomes", out_dir)
    outcomes = materialise(_cluster_outcomes(flows(spark, data_dir)), out(base, "cluster_outcomes_table"))
    sinks.write_delimited(outcomes.orderBy("flow_duration"), out(base, "cluster_outcomes"), sep="\t", header=False)
    return outcomes


def approx_cluster_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outcomes with exact count and mean and a median that meets any
    approximation tolerance: on the weighted pairs the exact median costs no
    more than an estimate, so it is computed exactly."""
    return _cluster_outcomes(flows(spark, data_dir))


def own_cluster_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per significant duration: count, mean, median forward bytes of the
    flows with exactly that duration."""
    df = flows(spark, data_dir)
    significant = C.significant_entities(C.build_edges(df), MIN_COUNT)
    outcomes = C.own_outcomes(df, significant)
    return outcomes.select(F.col(C.LEFT).alias("flow_duration"), "count", "mean", "median")


def cluster_label_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per significant duration: edges, distinct labels, the most common label
    and its share - whether a duration cluster isolates one traffic class."""
    purity = C.label_purity(_edges(spark, data_dir), MIN_COUNT)
    return purity.select(
        F.col(C.LEFT).alias("flow_duration"), "edges", "labels", F.col("top_right").alias("top_label"), "top_share"
    )


def cluster_overlap_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of duration clusters that share labels."""
    return C.overlap_components(C.threshold_edges(_edges(spark, data_dir), MIN_COUNT))


def sort_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Edges sorted as text (duration, then label) and numbered 1, 2, ...;
    written as TSV without header."""
    base = output_dir(spark, "sort_edges", out_dir)
    edges = _as_pair(_edges(spark, data_dir))
    ordered = edges.orderBy(F.col("flow_duration").cast("string"), F.col("label"))
    numbered = explore.number_rows(ordered, "position").select("position", "flow_duration", "label")
    sinks.write_delimited(numbered.select("flow_duration", "label"), out(base, "edges_sorted"), sep="\t", header=False)
    return numbered


# -- reference SQL (DuckDB) ------------------------------------------------------

_EDGES = "SELECT flow_duration, label FROM flow_records WHERE flow_duration IS NOT NULL AND label IS NOT NULL"
_SIG = f"SELECT flow_duration, count(*) AS count FROM ({_EDGES}) GROUP BY flow_duration HAVING count(*) >= 3"
_THRESHOLDED = f"SELECT * FROM ({_EDGES}) WHERE flow_duration IN (SELECT flow_duration FROM ({_SIG}))"
_PAIRS = f"""
SELECT e.flow_duration, r.fwd_bytes FROM ({_THRESHOLDED}) e
JOIN flow_records r ON r.label = e.label AND r.fwd_bytes IS NOT NULL
"""

BUILD_EDGES_SQL = f"SELECT flow_duration AS left_entity, label AS right_entity FROM ({_EDGES})"

ENTITY_COUNTS_SQL = f"""
SELECT flow_duration, count(*) AS count FROM ({_EDGES}) GROUP BY flow_duration ORDER BY count DESC, flow_duration
"""

SIGNIFICANT_ENTITIES_SQL = _SIG

THRESHOLD_EDGES_SQL = _THRESHOLDED

THRESHOLD_EDGES_SUBSTRING_SQL = f"""
WITH lines AS (SELECT flow_duration, label, CAST(flow_duration AS VARCHAR) || chr(9) || label AS line FROM ({_EDGES})),
     keys AS (SELECT CAST(flow_duration AS VARCHAR) AS k FROM ({_SIG}))
SELECT flow_duration, label FROM lines WHERE EXISTS (SELECT 1 FROM keys WHERE contains(lines.line, keys.k))
"""

CLUSTER_SIZES_SQL = f"SELECT flow_duration, count AS size FROM ({_SIG})"

CLUSTER_SIZE_HISTOGRAM_SQL = f"SELECT count AS size, count(*) AS clusters FROM ({_SIG}) GROUP BY count"

GRAPH_NODES_SQL = f"""
SELECT 'duration' AS side, CAST(flow_duration AS VARCHAR) AS node, count(*) AS degree,
       count(DISTINCT label) AS neighbours FROM ({_THRESHOLDED}) GROUP BY flow_duration
UNION ALL
SELECT 'label', label, count(*), count(DISTINCT flow_duration) FROM ({_THRESHOLDED}) GROUP BY label
"""

_TOP = """
SELECT label, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT label, count, row_number() OVER (ORDER BY count DESC, label) AS rank
  FROM (SELECT label, count(*) AS count FROM ({src}) GROUP BY label)
) WHERE rank <= 30
"""

TOP_TOKENS_SQL = f"""
SELECT 'thresholded' AS scope, * FROM ({_TOP.format(src=_THRESHOLDED)})
UNION ALL
SELECT 'all' AS scope, * FROM ({_TOP.format(src=_EDGES)})
"""

TOP_TOKEN_DIFF_SQL = f"""
SELECT label FROM ({_TOP.format(src=_THRESHOLDED)}) EXCEPT SELECT label FROM ({_TOP.format(src=_EDGES)})
"""

JOIN_OUTCOMES_SQL = f"SELECT flow_duration, fwd_bytes, count(*) AS pairs FROM ({_PAIRS}) GROUP BY 1, 2"

CLUSTER_OUTCOMES_SQL = f"""
SELECT e.flow_duration, count(r.fwd_bytes) AS count, avg(r.fwd_bytes) AS mean,
       CAST(quantile_cont(r.fwd_bytes, 0.5) AS DOUBLE) AS median
FROM ({_THRESHOLDED}) e LEFT JOIN flow_records r ON r.label = e.label AND r.fwd_bytes IS NOT NULL
GROUP BY e.flow_duration
"""

OWN_CLUSTER_OUTCOMES_SQL = f"""
SELECT flow_duration, count(*) AS count, avg(fwd_bytes) AS mean,
       CAST(quantile_cont(fwd_bytes, 0.5) AS DOUBLE) AS median
FROM flow_records
WHERE label IS NOT NULL AND fwd_bytes IS NOT NULL AND flow_duration IN (SELECT flow_duration FROM ({_SIG}))
GROUP BY flow_duration
"""

SORT_EDGES_SQL = f"""
SELECT row_number() OVER (ORDER BY CAST(flow_duration AS VARCHAR), label) AS position, flow_duration, label
FROM ({_EDGES})
"""

CLUSTER_LABEL_PURITY_SQL = f"""
WITH p AS (SELECT flow_duration, label, count(*) AS n FROM ({_EDGES}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY flow_duration ORDER BY n DESC, label) AS rn FROM p)
SELECT flow_duration, CAST(sum(n) AS BIGINT) AS edges, count(*) AS labels,
       max(CASE WHEN rn = 1 THEN label END) AS top_label,
       CAST(max(CASE WHEN rn = 1 THEN n END) AS DOUBLE) / sum(n) AS top_share
FROM r GROUP BY flow_duration HAVING sum(n) >= 3
"""
