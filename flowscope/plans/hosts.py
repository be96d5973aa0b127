"""Jobs about hosts: who attacks whom, in which incidents, who scans ports or
reports home, and how attacks spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowscope.operators import hosts as H
from flowscope.plans.common import flows, materialise, out, output_dir
from flowscope.sources import sinks, tables


def _flows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return H.with_addresses(flows(spark, data_dir), tables.flow_endpoints(spark, data_dir), list(columns))


def host_threat_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, most: int = 20) -> DataFrame:
    """Which hosts attack and which are attacked, next to all their traffic.

    Writes ``hosts`` (a table of all of them), and ``top_attackers`` and
    ``top_targets`` (one CSV file each), the hosts with the most attacks sent
    and received."""
    base = output_dir(spark, "host_threat_report", out_dir)
    hosts = materialise(H.host_activity(_flows(spark, data_dir, "flow_start", "label")), out(base, "hosts"))
    for name, attacks in (("top_attackers", "attacks_sent"), ("top_targets", "attacks_received")):
        order = [F.desc(attacks), F.asc("host")]
        top = hosts.orderBy(*order).limit(most).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        sinks.write_csv_report(top.select("rank", *hosts.columns).orderBy("rank"), out(base, name))
    return hosts


def attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each host was under which attack, for how long and from how many
    sources."""
    return H.attack_incidents(_flows(spark, data_dir, "flow_start", "label", "fwd_bytes", "bwd_bytes"))


def port_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts whose unanswered flows try ten or more ports of one host, or one
    port on ten or more hosts, in a day."""
    return H.port_scans(_flows(spark, data_dir, "flow_start", "dst_port", "bwd_packets"))


def beacon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that contact another host at regular intervals, as remotely
    controlled machines do."""
    return H.beacons(_flows(spark, data_dir, "flow_start"))


def attack_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many attacks lie between each attacked host and one where attacks
    began."""
    return H.attack_spread(_flows(spark, data_dir, "flow_start", "label"))


def flow_context_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features of each flow from the ten minutes before it: flows and ports of
    its source, flows and sources of its target."""
    base = output_dir(spark, "flow_context_features", out_dir)
    return H.context_features(materialise(_flows(spark, data_dir, "flow_start", "dst_port"), out(base, "flows")))


# -- reference SQL (DuckDB) ------------------------------------------------------

_FLOWS = """
WITH f AS (
  SELECT r.*, e.src_addr, e.dst_addr, upper(trim(regexp_replace(label, '[\\s\\pZ\\x{85}]+', ' ', 'g'))) AS label_key
  FROM (SELECT * FROM flow_records QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY ingested_at DESC) = 1) r
  LEFT JOIN (SELECT DISTINCT flow_id, src_addr, dst_addr FROM flow_endpoints) e USING (flow_id)
)"""

HOST_THREAT_REPORT_SQL = f"""{_FLOWS}, ends AS (
  SELECT src_addr AS host, dst_addr AS peer, 1 AS sent, coalesce(label_key <> 'BENIGN', false) AS attack, flow_start FROM f
  UNION ALL
  SELECT dst_addr, src_addr, 0, coalesce(label_key <> 'BENIGN', false), flow_start FROM f
)
SELECT host, count(*) FILTER (sent = 1) AS flows_sent, count(*) FILTER (sent = 0) AS flows_received,
       count(DISTINCT peer) FILTER (peer <> host) AS peers,
       count(*) FILTER (sent = 1 AND attack) AS attacks_sent, count(*) FILTER (sent = 0 AND attack) AS attacks_received,
       min(flow_start) FILTER (sent = 1 AND attack) AS first_attack_sent,
       min(flow_start) FILTER (sent = 0 AND attack) AS first_attack_received
FROM ends WHERE host IS NOT NULL GROUP BY host
"""

ATTACK_INCIDENTS_SQL = f"""{_FLOWS}, a AS (
  SELECT *, CASE WHEN flow_start - lag(flow_start) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM f WHERE label_key <> 'BENIGN' AND dst_addr IS NOT NULL AND flow_start IS NOT NULL
  WINDOW w AS (PARTITION BY dst_addr, label_key ORDER BY flow_start)
), i AS (
  SELECT *, sum(opens) OVER (PARTITION BY dst_addr, label_key ORDER BY flow_start ROWS UNBOUNDED PRECEDING) AS incident FROM a
)
SELECT dst_addr, label_key, min(flow_start) AS incident_start, max(flow_start) AS incident_end, count(*) AS flows,
       count(DISTINCT src_addr) AS attackers, CAST(sum(coalesce(fwd_bytes, 0) + coalesce(bwd_bytes, 0)) AS BIGINT) AS total_bytes
FROM i GROUP BY dst_addr, label_key, incident
"""

PORT_SCAN_REPORT_SQL = f"""{_FLOWS}, p AS (
  SELECT src_addr, CAST(flow_start AS DATE) AS day, dst_addr, dst_port FROM f
  WHERE bwd_packets = 0 AND src_addr IS NOT NULL AND dst_addr IS NOT NULL AND dst_port IS NOT NULL AND flow_start IS NOT NULL
), n AS (SELECT src_addr, day, count(*) AS probes FROM p GROUP BY ALL),
a AS (SELECT src_addr, day, max(c) AS ports_on_one_target
      FROM (SELECT src_addr, day, dst_addr, count(DISTINCT dst_port) AS c FROM p GROUP BY ALL) GROUP BY ALL),
b AS (SELECT src_addr, day, max(c) AS targets_on_one_port
      FROM (SELECT src_addr, day, dst_port, count(DISTINCT dst_addr) AS c FROM p GROUP BY ALL) GROUP BY ALL)
SELECT * FROM n JOIN a USING (src_addr, day) JOIN b USING (src_addr, day)
WHERE ports_on_one_target >= 10 OR targets_on_one_port >= 10
"""

BEACON_REPORT_SQL = f"""{_FLOWS}, d AS (
  SELECT src_addr, dst_addr, flow_start,
         (epoch_us(flow_start) - lag(epoch_us(flow_start)) OVER (PARTITION BY src_addr, dst_addr ORDER BY flow_start)) / 1e6 AS s
  FROM f WHERE src_addr IS NOT NULL AND dst_addr IS NOT NULL AND flow_start IS NOT NULL
)
SELECT src_addr, dst_addr, count(*) AS flows, min(flow_start) AS first_start, max(flow_start) AS last_start,
       avg(s) AS mean_interval_s, stddev_pop(s) / avg(s) AS variation
FROM d GROUP BY src_addr, dst_addr HAVING count(*) >= 8 AND avg(s) > 0 AND stddev_pop(s) / avg(s) <= 0.2
"""

FLOW_CONTEXT_FEATURES_SQL = f"""{_FLOWS}, s AS (
  SELECT a.flow_id, count(*) AS flows, count(DISTINCT b.dst_port) AS items
  FROM f a JOIN f b ON a.src_addr = b.src_addr AND b.flow_start BETWEEN a.flow_start - INTERVAL 10 MINUTE AND a.flow_start
  GROUP BY a.flow_id
), t AS (
  SELECT a.flow_id, count(*) AS flows, count(DISTINCT b.src_addr) AS items
  FROM f a JOIN f b ON a.dst_addr = b.dst_addr AND b.flow_start BETWEEN a.flow_start - INTERVAL 10 MINUTE AND a.flow_start
  GROUP BY a.flow_id
)
SELECT flow_id, s.flows AS flows_from_source, s.items AS ports_from_source, t.flows AS flows_to_target, t.items AS sources_to_target
FROM f LEFT JOIN s USING (flow_id) LEFT JOIN t USING (flow_id)
"""
