"""The flow export schema: the 78 features in export order, plus the label.

Delivered files carry a header of 79 names (78 features and ``Label``); the
typed ``flow_records`` table stores the same features under snake_case names
and adds ``flow_id``, ``capture_file``, ``flow_start`` and ``ingested_at``.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
D = T.DoubleType()

# The exporter's features in export order, with their stored types.
FEATURES: list[tuple[str, T.DataType]] = [
    ("dst_port", L), ("flow_duration", L), ("fwd_packets", L), ("bwd_packets", L),
    ("fwd_bytes", L), ("bwd_bytes", L),
    ("fwd_packet_length_max", L), ("fwd_packet_length_min", L),
    ("fwd_packet_length_mean", D), ("fwd_packet_length_std", D),
    ("bwd_packet_length_max", L), ("bwd_packet_length_min", L),
    ("bwd_packet_length_mean", D), ("bwd_packet_length_std", D),
    ("flow_bytes_s", D), ("flow_packets_s", D), ("flow_iat_mean", D), ("flow_iat_std", D),
    ("flow_iat_max", L), ("flow_iat_min", L), ("fwd_iat_total", L),
    ("fwd_iat_mean", D), ("fwd_iat_std", D), ("fwd_iat_max", L), ("fwd_iat_min", L),
    ("bwd_iat_total", L), ("bwd_iat_mean", D), ("bwd_iat_std", D),
    ("bwd_iat_max", L), ("bwd_iat_min", L),
    ("fwd_psh_flags", L), ("bwd_psh_flags", L), ("fwd_urg_flags", L), ("bwd_urg_flags", L),
    ("fwd_header_length", L), ("bwd_header_length", L),
    ("fwd_packets_s", D), ("bwd_packets_s", D),
    ("min_packet_length", L), ("max_packet_length", L),
    ("packet_length_mean", D), ("packet_length_std", D), ("packet_length_variance", D),
    ("fin_flag_count", L), ("syn_flag_count", L), ("rst_flag_count", L), ("psh_flag_count", L),
    ("ack_flag_count", L), ("urg_flag_count", L), ("cwe_flag_count", L), ("ece_flag_count", L),
    ("down_up_ratio", L), ("average_packet_size", D),
    ("avg_fwd_segment_size", D), ("avg_bwd_segment_size", D), ("fwd_header_length_2", L),
    ("fwd_avg_bytes_bulk", L), ("fwd_avg_packets_bulk", L), ("fwd_avg_bulk_rate", L),
    ("bwd_avg_bytes_bulk", L), ("bwd_avg_packets_bulk", L), ("bwd_avg_bulk_rate", L),
    ("subflow_fwd_packets", L), ("subflow_fwd_bytes", L),
    ("subflow_bwd_packets", L), ("subflow_bwd_bytes", L),
    ("init_win_bytes_forward", L), ("init_win_bytes_backward", L),
    ("act_data_pkt_fwd", L), ("min_seg_size_forward", L),
    ("active_mean", D), ("active_std", D), ("active_max", L), ("active_min", L),
    ("idle_mean", D), ("idle_std", D), ("idle_max", L), ("idle_min", L),
]

FEATURE_NAMES: list[str] = [name for name, _ in FEATURES]
DOUBLE_FEATURES: list[str] = [name for name, t in FEATURES if isinstance(t, T.DoubleType)]
LONG_FEATURES: list[str] = [name for name, t in FEATURES if isinstance(t, T.LongType)]

# Number of fields on a delivered data line: 78 features and the label.
LINE_FIELDS = len(FEATURES) + 1

BENIGN = "BENIGN"


def export_schema() -> T.StructType:
    """The explicit 79-column schema of a delivered flow file, snake_case names."""
    fields = [T.StructField(name, t, True) for name, t in FEATURES]
    fields.append(T.StructField("label", T.StringType(), True))
    return T.StructType(fields)


def flow_records_schema() -> T.StructType:
    """Schema of the typed flow table: keys, timestamps, features, label."""
    head = [
        T.StructField("flow_id", T.LongType(), False),
        T.StructField("capture_file", T.StringType(), False),
        T.StructField("flow_start", T.TimestampType(), True),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
    return T.StructType(head + list(export_schema().fields))
