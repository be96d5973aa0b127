"""Small hand-built flow tables for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

EIGHT_ROWS = [
    # flow_id, dst_port, flow_duration, fwd_packets, bwd_packets, fwd_bytes, bwd_bytes, flow_bytes_s, label
    (1, 80, 3, 2, 2, 0, 10, 100.0, "BENIGN"),
    (2, 80, 3, 2, 0, 4, 10, 200.0, "DoS Hulk"),
    (3, 80, 3, 1, 1, 5, 10, 300.0, "DoS Hulk"),
    (4, 53, 30, 1, 1, 20, 10, 400.0, "BENIGN"),
    (5, 53, 30, 2, 2, 6, 0, 500.0, "BENIGN"),
    (6, 443, 7, 3, 1, 19, 10, 600.0, "DoS Slowhttptest"),
    (7, 0, -1, 1, 0, 8, 8, 700.0, "BENIGN"),
    (8, 70000, 9, 1, 1, -1, 4, 800.0, "BENIGN"),
]

SCHEMA = T.StructType(
    [
        T.StructField("flow_id", T.LongType()),
        T.StructField("dst_port", T.LongType()),
        T.StructField("flow_duration", T.LongType()),
        T.StructField("fwd_packets", T.LongType()),
        T.StructField("bwd_packets", T.LongType()),
        T.StructField("fwd_bytes", T.LongType()),
        T.StructField("bwd_bytes", T.LongType()),
        T.StructField("flow_bytes_s", T.DoubleType()),
        T.StructField("label", T.StringType()),
        T.StructField("capture_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def eight_rows(spark):
    rows = [(*r, "lab-1/20260302/f.csv", T0 + dt.timedelta(seconds=r[0])) for r in EIGHT_ROWS]
    return spark.createDataFrame(rows, SCHEMA)


def flows_from(spark, rows):
    """Rows given as dicts over SCHEMA's columns; missing columns are NULL."""
    names = [f.name for f in SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMA)
