"""Jobs over the port-to-service registry: code profiles and traffic per
registered service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import profile, strings
from flowscope.sources import tables


def _ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.service_ports(spark, data_dir)


def service_prefix_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service-code prefixes (text before the first '-') seen more than 5 times."""
    return strings.prefix_frequency(_ports(spark, data_dir), "service_code", "-", 6, "prefix")


def service_suffix_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service-code suffixes (text after the last '-') seen more than 5 times."""
    return strings.suffix_frequency(_ports(spark, data_dir), "service_code", "-", 6, "suffix")


def case_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service codes that repeat when letter case is ignored."""
    return strings.duplicate_clusters(_ports(spark, data_dir), "service_code", "code_lower")


def code_length_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service codes per length class: EMPTY, SHORT, MEDIUM or LONG."""
    return strings.length_distribution(_ports(spark, data_dir), "service_code", "length_class")


def service_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows, malicious flows and bytes per registered service code."""
    return profile.service_traffic_summary(tables.flow_records(spark, data_dir), _ports(spark, data_dir))


# -- reference SQL (DuckDB) ------------------------------------------------------

SERVICE_PREFIX_FREQUENCY_SQL = """
SELECT prefix, count(*) AS count
FROM (SELECT CASE WHEN strpos(service_code, '-') > 0 THEN substr(service_code, 1, strpos(service_code, '-') - 1)
                  ELSE service_code END AS prefix
      FROM service_ports WHERE service_code IS NOT NULL)
GROUP BY prefix HAVING count(*) > 5
"""

SERVICE_SUFFIX_FREQUENCY_SQL = """
SELECT suffix, count(*) AS count
FROM (SELECT regexp_extract(service_code, '([^-]*)$', 1) AS suffix FROM service_ports WHERE service_code IS NOT NULL)
GROUP BY suffix HAVING count(*) > 5
"""

CASE_DUPLICATE_CODES_SQL = """
SELECT lower(service_code) AS code_lower, count(*) AS count FROM service_ports
WHERE service_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CODE_LENGTH_CLASSES_SQL = """
SELECT CASE WHEN n = 0 THEN 'EMPTY' WHEN n <= 4 THEN 'SHORT' WHEN n <= 10 THEN 'MEDIUM' ELSE 'LONG' END AS length_class,
       count(*) AS count
FROM (SELECT length(coalesce(service_code, '')) AS n FROM service_ports) GROUP BY 1
"""

SERVICE_TRAFFIC_SUMMARY_SQL = """
WITH codes AS (SELECT DISTINCT port, service_code FROM service_ports WHERE service_code IS NOT NULL)
SELECT c.service_code, count(*) AS flows,
       count_if(f.label IS NOT NULL AND f.label <> 'BENIGN') AS malicious_flows,
       CAST(sum(coalesce(f.fwd_bytes, 0) + coalesce(f.bwd_bytes, 0)) AS BIGINT) AS total_bytes
FROM flow_records f LEFT JOIN codes c ON f.dst_port = c.port
GROUP BY c.service_code
"""
