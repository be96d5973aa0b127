"""The analysis-ready flow table: each flow once, with a clean label and its
sensor, and the flows that can't be used set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import canonical_label, finite_or_null
from flowscope.operators.quality import MAX_PORT
from flowscope.plans.common import flows, materialise, out, output_dir
from flowscope.plans.loads import merge_latest
from flowscope.schema import BENIGN
from flowscope.sources import tables
from flowscope.sources.versions import new_version, publish

#: Features divided by the duration, which have no finite value when it is 0.
RATES = ("flow_bytes_s", "flow_packets_s", "fwd_packets_s", "bwd_packets_s")
CURATED_COLUMNS = [
    "flow_id", "sensor", "capture_day", "flow_start", "dst_port", "flow_duration",
    "flow_bytes_s", "flow_packets_s", "label_key", "is_malicious",
]


def curate(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each flow's latest delivery with ``label_key``, ``is_malicious``, sensor
    and capture day, rates that are finite or NULL, and ``reason``: why the
    flow can't be used, or NULL."""
    latest = merge_latest(None, records)
    key = canonical_label("label")
    reasons = {
        "no label": F.coalesce(key == "", F.lit(True)),
        "no valid port": ~F.coalesce(F.col("dst_port").between(0, MAX_PORT), F.lit(False)),
        "no duration": F.col("flow_duration").isNull(),
    }
    reason = F.nullif(F.concat_ws(", ", *(F.when(hit, F.lit(name)) for name, hit in reasons.items())), F.lit(""))
    latest = latest.withColumns({"label_key": key, "is_malicious": (key != BENIGN).cast("int"), "reason": reason})
    latest = latest.withColumns({name: finite_or_null(name) for name in RATES})
    files = manifest.groupBy(F.col("file_name").alias("capture_file")).agg(F.max("sensor").alias("sensor"), F.max("capture_day").alias("capture_day"))
    return latest.join(files, "capture_file", "left")


def curated_flow_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the curated table and the quarantine, both under ``out_dir``, and
    return the curated flows.

    ``flows`` has all features and is partitioned by capture day;
    ``quarantine`` has the other flows with a reason. A rerun writes both anew
    and then makes them current at once, so readers never see half of a table,
    and days that no longer occur are gone."""
    base = output_dir(spark, "curated_flow_table", out_dir)
    version = new_version(base)
    files = materialise(tables.capture_files(spark, data_dir).select("file_name", "sensor", "capture_day").distinct(), out(version, "manifest"))
    every = materialise(curate(flows(spark, data_dir), files), out(version, "latest"))
    # days are split or joined by their size, so one busy day is no bottleneck
    good = every.filter("reason is null").drop("reason").hint("rebalance", "capture_day")
    good.write.partitionBy("capture_day").parquet(out(version, "flows"))
    every.filter("reason is not null").write.parquet(out(version, "quarantine"))
    publish(spark, base, version)
    return spark.read.schema(good.schema).parquet(out(version, "flows")).select(*CURATED_COLUMNS)


# -- reference SQL (DuckDB) ------------------------------------------------------

CURATED_FLOW_TABLE_SQL = """
WITH latest AS (
  SELECT *, upper(trim(regexp_replace(label, '[\\s\\pZ\\x{85}]+', ' ', 'g'))) AS label_key
  FROM flow_records QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY ingested_at DESC) = 1
), files AS (SELECT DISTINCT file_name, sensor, capture_day FROM capture_files)
SELECT flow_id, sensor, capture_day, flow_start, dst_port, flow_duration,
       CASE WHEN isfinite(flow_bytes_s) THEN flow_bytes_s END AS flow_bytes_s,
       CASE WHEN isfinite(flow_packets_s) THEN flow_packets_s END AS flow_packets_s,
       label_key, CAST(label_key <> 'BENIGN' AS INTEGER) AS is_malicious
FROM latest LEFT JOIN files ON file_name = capture_file
WHERE label_key <> '' AND dst_port BETWEEN 0 AND 65535 AND flow_duration IS NOT NULL
"""
