"""Index of the reference SQL statements, by job name.

Each statement is DuckDB SQL over the tables registered as views under their
names, and states what the job of the same name returns. Jobs whose result
SQL cannot state exactly (samples, estimates, models, iterative trims,
components) have no entry; their tests use brute-force checks instead."""

from flowscope.plans import clusters, curated, flows, hosts, lines, profiles, registry, reports

ORACLE_SQL: dict[str, str] = {
    "traffic_report": reports.TRAFFIC_REPORT_SQL,
    "exploration_report": reports.EXPLORATION_REPORT_SQL,
    "signal_report": reports.SIGNAL_REPORT_SQL,
    "cluster_report": reports.CLUSTER_REPORT_SQL,
    "validate_capture_manifest": lines.VALIDATE_CAPTURE_MANIFEST_SQL,
    "write_report_csv": flows.WRITE_REPORT_CSV_SQL,
    "write_delimited_table": flows.WRITE_DELIMITED_TABLE_SQL,
    "write_text_report": flows.WRITE_TEXT_REPORT_SQL,
    "table_shape": flows.TABLE_SHAPE_SQL,
    "normalize_headers": lines.NORMALIZE_HEADERS_SQL,
    "find_columns": lines.FIND_COLUMNS_SQL,
    "clean_lines": lines.CLEAN_LINES_SQL,
    "cleaning_preview": lines.CLEANING_PREVIEW_SQL,
    "lines_without_port_zero": lines.LINES_WITHOUT_PORT_ZERO_SQL,
    "valid_flows": flows.VALID_FLOWS_SQL,
    "require_keys": flows.REQUIRE_KEYS_SQL,
    "require_ranges": flows.REQUIRE_RANGES_SQL,
    "drop_test_rows": flows.DROP_TEST_ROWS_SQL,
    "quality_filter": flows.QUALITY_FILTER_SQL,
    "flag_malicious": flows.FLAG_MALICIOUS_SQL,
    "byte_ratio": flows.BYTE_RATIO_SQL,
    "ratio_buckets": flows.RATIO_BUCKETS_SQL,
    "ratio_bucket_counts": flows.RATIO_BUCKET_COUNTS_SQL,
    "ratio_summary": flows.RATIO_SUMMARY_SQL,
    "port_frequency": flows.PORT_FREQUENCY_SQL,
    "packet_count_frequency": flows.PACKET_COUNT_FREQUENCY_SQL,
    "label_frequency": flows.LABEL_FREQUENCY_SQL,
    "distinct_port_packet_pairs": flows.DISTINCT_PORT_PACKET_PAIRS_SQL,
    "skinny_port_label": flows.SKINNY_PORT_LABEL_SQL,
    "ranked_top_ports": flows.RANKED_TOP_PORTS_SQL,
    "top_ports": flows.TOP_PORTS_SQL,
    "top_labels": flows.TOP_LABELS_SQL,
    "head_rows": flows.HEAD_ROWS_SQL,
    "tail_rows": flows.TAIL_ROWS_SQL,
    "label_signals": flows.LABEL_SIGNALS_SQL,
    "outlier_label_flags": flows.OUTLIER_LABEL_FLAGS_SQL,
    "ranked_signals": flows.RANKED_SIGNALS_SQL,
    "flow_summary": flows.FLOW_SUMMARY_SQL,
    "duration_label_correlation": flows.DURATION_LABEL_CORRELATION_SQL,
    "sort_edges": clusters.SORT_EDGES_SQL,
    "service_prefix_frequency": registry.SERVICE_PREFIX_FREQUENCY_SQL,
    "service_suffix_frequency": registry.SERVICE_SUFFIX_FREQUENCY_SQL,
    "case_duplicate_codes": registry.CASE_DUPLICATE_CODES_SQL,
    "code_length_classes": registry.CODE_LENGTH_CLASSES_SQL,
    "build_edges": clusters.BUILD_EDGES_SQL,
    "entity_counts": clusters.ENTITY_COUNTS_SQL,
    "significant_entities": clusters.SIGNIFICANT_ENTITIES_SQL,
    "threshold_edges": clusters.THRESHOLD_EDGES_SQL,
    "threshold_edges_substring": clusters.THRESHOLD_EDGES_SUBSTRING_SQL,
    "cluster_sizes": clusters.CLUSTER_SIZES_SQL,
    "cluster_size_histogram": clusters.CLUSTER_SIZE_HISTOGRAM_SQL,
    "graph_nodes": clusters.GRAPH_NODES_SQL,
    "top_tokens": clusters.TOP_TOKENS_SQL,
    "top_token_diff": clusters.TOP_TOKEN_DIFF_SQL,
    "join_outcomes": clusters.JOIN_OUTCOMES_SQL,
    "cluster_outcomes": clusters.CLUSTER_OUTCOMES_SQL,
    "port_label_matrix": profiles.PORT_LABEL_MATRIX_SQL,
    "service_traffic_summary": registry.SERVICE_TRAFFIC_SUMMARY_SQL,
    "capture_file_quality": profiles.CAPTURE_FILE_QUALITY_SQL,
    "label_variants": profiles.LABEL_VARIANTS_SQL,
    "repeated_flow_report": profiles.REPEATED_FLOW_REPORT_SQL,
    "feature_profile_by_label": profiles.FEATURE_PROFILE_BY_LABEL_SQL,
    "nonfinite_value_report": profiles.NONFINITE_VALUE_REPORT_SQL,
    "hourly_label_traffic": profiles.HOURLY_LABEL_TRAFFIC_SQL,
    "late_arrival_report": profiles.LATE_ARRIVAL_REPORT_SQL,
    "own_cluster_outcomes": clusters.OWN_CLUSTER_OUTCOMES_SQL,
    "attack_time_windows": profiles.ATTACK_TIME_WINDOWS_SQL,
    "heavy_hitter_ports": profiles.HEAVY_HITTER_PORTS_SQL,
    "cluster_label_purity": clusters.CLUSTER_LABEL_PURITY_SQL,
    "ratio_summary_by_label": flows.RATIO_SUMMARY_BY_LABEL_SQL,
    "label_packet_rates": flows.LABEL_PACKET_RATES_SQL,
    "curated_flow_table": curated.CURATED_FLOW_TABLE_SQL,
    "port_flood_bursts": profiles.PORT_FLOOD_BURSTS_SQL,
    "traffic_pattern_report": profiles.TRAFFIC_PATTERN_REPORT_SQL,
    "sensor_label_mix": profiles.SENSOR_LABEL_MIX_SQL,
    "host_threat_report": hosts.HOST_THREAT_REPORT_SQL,
    "attack_incidents": hosts.ATTACK_INCIDENTS_SQL,
    "port_scan_report": hosts.PORT_SCAN_REPORT_SQL,
    "beacon_report": hosts.BEACON_REPORT_SQL,
    "flow_context_features": hosts.FLOW_CONTEXT_FEATURES_SQL,
}
