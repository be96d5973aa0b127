"""Operators on hand-sized inputs: every threshold and tie rule."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from flowscope.operators import clusters as C
from flowscope.operators import explore, quality, signals, strings
from flowscope.operators.graph import components
from flowscope.functions import canonical_label, clean_line, csv_fields
from tests.fixtures import eight_rows, flows_from


def ids(df):
    return sorted(r["flow_id"] for r in df.select("flow_id").collect())


def test_valid_flows_drops_out_of_range_port(spark):
    assert ids(quality.valid_flows(eight_rows(spark))) == [1, 2, 3, 4, 5, 6, 7]


def test_valid_flows_port_edges(spark):
    rows = [{"flow_id": i, "dst_port": p, "flow_duration": 1, "label": "x"} for i, p in enumerate([-1, 0, 65535, 65536, None])]
    kept = quality.valid_flows(flows_from(spark, rows))
    assert sorted(r["dst_port"] for r in kept.collect()) == [0, 65535]


def test_quality_filter_drops_test_label_and_negative_bytes(spark):
    assert ids(quality.quality_filter(eight_rows(spark))) == [1, 2, 3, 4, 5, 7]


def test_require_ranges_bounds_inclusive(spark):
    rows = [
        {"flow_id": i, "dst_port": 1, "fwd_bytes": b, "bwd_bytes": 0}
        for i, b in enumerate([0, 100_000_000, 100_000_001, None])
    ]
    assert ids(quality.require_ranges(flows_from(spark, rows))) == [0, 1]


def test_drop_rows_containing_any_case_and_null_label(spark):
    rows = [
        {"flow_id": 1, "label": "DoS Slowhttptest", "capture_file": "a"},
        {"flow_id": 2, "label": None, "capture_file": "a"},
        {"flow_id": 3, "label": "BENIGN", "capture_file": "TeSt/x.csv"},
        {"flow_id": 4, "label": "BENIGN", "capture_file": "a"},
    ]
    assert ids(quality.drop_rows_containing(flows_from(spark, rows))) == [2, 4]


def test_flag_malicious_exact_benign_only(spark):
    rows = [{"flow_id": i, "label": lab} for i, lab in enumerate(["BENIGN", "benign", "BENIGN ", None, "DoS"])]
    got = {r["flow_id"]: r["is_malicious"] for r in quality.flag_malicious(flows_from(spark, rows)).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 0, 4: 1}


def test_ratio_buckets(spark):
    df = signals.bucketize_ratio(signals.safe_ratio(eight_rows(spark)))
    got = {}
    for r in df.collect():
        got.setdefault(r["bucket"], []).append(r["flow_id"])
    assert {k: sorted(v) for k, v in got.items()} == {"ZERO": [1], "LO": [2, 8], "MID": [3, 6, 7], "HI": [4, 5]}


def test_ratio_summary_rounds_half_away_from_zero(spark):
    got = {r["fwd_packets"]: tuple(r)[1:] for r in signals.ratio_summary(eight_rows(spark)).collect()}
    assert got == {1: (4, 0.813, -0.25, 2.0), 2: (3, 2.133, 0.0, 6.0), 3: (1, 1.9, 1.9, 1.9)}


def test_label_frequency_after_validation(spark):
    freq = explore.value_counts(quality.valid_flows(eight_rows(spark)), "label")
    assert [tuple(r) for r in freq.collect()] == [("BENIGN", 4), ("DoS Hulk", 2), ("DoS Slowhttptest", 1)]


def test_ranked_top_ports(spark):
    top = explore.ranked_top(quality.valid_flows(eight_rows(spark)), "dst_port", 20)
    assert [tuple(r) for r in top.collect()] == [(80, 3, 1), (53, 2, 2), (0, 1, 3), (443, 1, 4)]


def test_value_counts_tie_orders(spark):
    rows = [{"flow_id": i, "dst_port": p} for i, p in enumerate([42, 8612, 53498])]
    df = flows_from(spark, rows)
    order = lambda ties: [r["dst_port"] for r in explore.value_counts(df, "dst_port", ties).collect()]
    assert order("asc") == [42, 8612, 53498]
    assert order("text_asc") == [42, 53498, 8612]
    assert order("text_desc") == [8612, 53498, 42]


def test_label_signals_after_quality(spark):
    sig = signals.label_signals(quality.quality_filter(eight_rows(spark)))
    got = {r["label"]: r for r in sig.collect()}
    b = got["BENIGN"]
    assert (b["count"], b["flow_duration_mean"], b["flow_duration_std"], b["flow_duration_min"], b["flow_duration_max"]) == (4, 15.5, 14.569, -1.0, 30.0)
    assert (b["flow_bytes_s_mean"], b["flow_bytes_s_std"], b["flow_bytes_s_min"], b["flow_bytes_s_max"]) == (425.0, 216.506, 100.0, 700.0)
    h = got["DoS Hulk"]
    assert (h["flow_duration_mean"], h["flow_duration_std"], h["flow_bytes_s_mean"], h["flow_bytes_s_std"]) == (3.0, 0.0, 250.0, 50.0)


def test_label_signals_counts_nonfinite_as_zero(spark):
    rows = [{"flow_id": i, "label": "x", "flow_bytes_s": v} for i, v in enumerate([float("inf"), float("nan"), None, 4.0])]
    r = signals.label_signals(flows_from(spark, rows), metrics=("flow_bytes_s",)).collect()[0]
    assert (r["flow_bytes_s_mean"], r["flow_bytes_s_max"], r["flow_bytes_s_min"]) == (1.0, 4.0, 0.0)


def test_outlier_flag_threshold(spark):
    def flag(n):
        rows = [{"flow_id": i, "label": "g", "flow_bytes_s": 100.0 if i == 0 else 0.0} for i in range(n)]
        sig = signals.label_signals(flows_from(spark, rows), metrics=("flow_bytes_s",))
        return signals.flag_outlier_groups(sig).collect()[0]["outlier_flag"]

    assert flag(9) == "NO"
    assert flag(11) == "YES"


def test_flow_summary_and_one_row_class(spark):
    summary = signals.flow_summary(quality.flag_malicious(quality.valid_flows(eight_rows(spark))))
    got = {r["is_malicious"]: r for r in summary.collect()}
    assert got[0]["mean_flow_duration"] == 15.5
    assert math.isclose(got[0]["stddev_flow_duration"], 16.8226, abs_tol=1e-4)
    assert (got[1]["max_flow_duration"], got[1]["min_flow_duration"]) == (7, 3)
    one = signals.flow_summary(quality.flag_malicious(eight_rows(spark).filter("flow_id = 6")))
    assert one.collect()[0]["stddev_flow_duration"] is None


def test_correlation_and_constant_side(spark):
    valid = quality.flag_malicious(quality.valid_flows(eight_rows(spark)))
    r = signals.label_correlation(valid).collect()[0]
    assert r["rows"] == 7 and math.isclose(r["correlation"], -0.446250, abs_tol=1e-6)
    benign = quality.flag_malicious(eight_rows(spark).filter("label = 'BENIGN'"))
    assert signals.label_correlation(benign).collect()[0]["correlation"] is None


def test_string_profiles(spark):
    df = spark.createDataFrame([(c,) for c in ["a-b-c", "ab", "a-", None, ""]], "code string")
    pre = {r["prefix"]: r["count"] for r in strings.prefix_frequency(df, "code", min_count=1).collect()}
    suf = {r["suffix"]: r["count"] for r in strings.suffix_frequency(df, "code", min_count=1).collect()}
    assert pre == {"a": 2, "ab": 1, "": 1}
    assert suf == {"c": 1, "ab": 1, "": 2}
    lengths = spark.createDataFrame([("x" * n,) for n in [0, 4, 5, 10, 11]] + [(None,)], "code string")
    got = {r["length_class"]: r["count"] for r in strings.length_distribution(lengths, "code").collect()}
    assert got == {"EMPTY": 2, "SHORT": 1, "MEDIUM": 2, "LONG": 1}


def test_prefix_threshold_more_than_five(spark):
    df = spark.createDataFrame([("A-1",)] * 5 + [("B-1",)] * 6, "code string")
    assert [r["prefix"] for r in strings.prefix_frequency(df, "code").collect()] == ["B"]


def test_case_duplicates(spark):
    df = spark.createDataFrame([("Web-1",), ("WEB-1",), ("x",), (None,)], "code string")
    assert [tuple(r) for r in strings.duplicate_clusters(df, "code").collect()] == [("web-1", 2)]


def _cluster_edges(spark):
    return C.build_edges(eight_rows(spark))


def test_significant_entities_at_least_three(spark):
    sig = C.significant_entities(_cluster_edges(spark), 3).collect()
    assert [(r["left_entity"], r["count"]) for r in sig] == [(3, 3)]


def test_threshold_exact_and_substring(spark):
    edges = _cluster_edges(spark)
    exact = sorted(r["left_entity"] for r in C.threshold_edges(edges).collect())
    sub = sorted(r["left_entity"] for r in C.threshold_edges_substring(edges).collect())
    assert exact == [3, 3, 3]
    assert sub == [3, 3, 3, 30, 30]


def test_substring_match_inside_label(spark):
    rows = [{"flow_id": i, "flow_duration": 5, "label": "L"} for i in range(3)]
    rows.append({"flow_id": 9, "flow_duration": 77, "label": "x5y"})
    edges = C.build_edges(flows_from(spark, rows))
    assert sorted(r["left_entity"] for r in C.threshold_edges_substring(edges).collect()) == [5, 5, 5, 77]


def test_cluster_outcomes_weighted(spark):
    df = eight_rows(spark)
    edges = C.build_edges(df)
    got = [tuple(r) for r in C.cluster_outcomes(C.threshold_edges(edges), df).collect()]
    assert len(got) == 1
    d, n, mean, median = got[0]
    assert (d, n, median) == (3, 9, 5.0) and math.isclose(mean, 51 / 9)
    sub = {r[0]: tuple(r) for r in C.cluster_outcomes(C.threshold_edges_substring(edges), df).collect()}
    assert sub[30][1:] == (10, 6.6, 6.0)


def test_weighted_outcomes_equal_plain_join(spark):
    df = eight_rows(spark)
    th = C.threshold_edges_substring(C.build_edges(df))
    plain = (
        th.join(df.filter(F.col("fwd_bytes").isNotNull()), th.right_entity == df.label)
        .groupBy("left_entity", "fwd_bytes")
        .count()
    )
    weighted = C.join_outcomes(th, df, salts=3)
    assert sorted(tuple(r) for r in plain.collect()) == sorted(tuple(r) for r in weighted.collect())


def test_cluster_outcomes_match_brute_force(spark):
    """Count, mean and median per duration against a plain-Python label join,
    on rows with even and odd group sizes, negative values, ties and NULLs."""
    import random
    import statistics

    rnd = random.Random(7)
    rows = []
    for i in range(300):
        rows.append({
            "flow_id": i,
            "flow_duration": rnd.choice([1, 2, 3, 4, 5, 6, None]),
            "label": rnd.choice(["A", "B", "C", "c", "D ", None]),
            "fwd_bytes": rnd.choice([-3, 0, 1, 1, 2, 10, 10, 99, None]),
        })
    # a duration whose label never comes with a value
    rows += [{"flow_id": 300 + i, "flow_duration": 7, "label": "silent", "fwd_bytes": None} for i in range(3)]
    df = flows_from(spark, rows)
    got = {r[0]: tuple(r[1:]) for r in C.cluster_outcomes(C.build_edges(df), df, salts=4, min_count=3).collect()}
    edges = [(r["flow_duration"], r["label"]) for r in rows if r["flow_duration"] is not None and r["label"] is not None]
    want = {}
    for d in {e[0] for e in edges}:
        mine = [lab for e, lab in edges if e == d]
        if len(mine) < 3:
            continue
        vals = [r["fwd_bytes"] for lab in mine for r in rows if r["label"] == lab and r["fwd_bytes"] is not None]
        if vals:
            want[d] = (len(vals), statistics.fmean(vals), float(statistics.median(vals)))
    assert got.pop(7) == (0, None, None)
    assert set(got) == set(want)
    for d, (n, mean, median) in want.items():
        assert got[d][0] == n and math.isclose(got[d][1], mean) and got[d][2] == median


def test_label_purity_ties_and_threshold(spark):
    rows = [
        {"flow_id": 1, "flow_duration": 7, "label": "b"},
        {"flow_id": 2, "flow_duration": 7, "label": "a"},
        {"flow_id": 3, "flow_duration": 7, "label": "b"},
        {"flow_id": 4, "flow_duration": 7, "label": "a"},
        {"flow_id": 5, "flow_duration": 7, "label": "C"},
        {"flow_id": 6, "flow_duration": 8, "label": "x"},
        {"flow_id": 7, "flow_duration": 8, "label": "x"},
        {"flow_id": 8, "flow_duration": 8, "label": None},
        {"flow_id": 9, "flow_duration": None, "label": "x"},
    ]
    got = {r[0]: tuple(r[1:]) for r in C.label_purity(C.build_edges(flows_from(spark, rows)), 2).collect()}
    assert got == {7: (5, 3, "a", 0.4), 8: (2, 1, "x", 1.0)}


def test_own_outcomes(spark):
    df = eight_rows(spark)
    sig = C.significant_entities(C.build_edges(df))
    assert [tuple(r) for r in C.own_outcomes(df, sig).collect()] == [(3, 3, 3.0, 4.0)]


def test_top_tokens_and_diff(spark):
    rows = [{"flow_id": i, "flow_duration": 1, "label": f"T{i:02d}"} for i in range(30)]
    rows += [{"flow_id": 100 + i, "flow_duration": 1, "label": "Z"} for i in range(5)]
    rows += [{"flow_id": 200 + i, "flow_duration": 1000 + i, "label": f"O{i // 2:02d}"} for i in range(60)]
    edges = C.build_edges(flows_from(spark, rows))
    top = C.top_tokens(edges, 30).collect()
    assert [r["rank"] for r in top] == list(range(1, 31))
    assert [r[C.RIGHT] for r in top] == ["Z"] + [f"O{i:02d}" for i in range(29)]
    diff = {r[0] for r in C.top_token_diff(C.threshold_edges(edges), edges, 30).collect()}
    assert diff == {f"T{i:02d}" for i in range(29)}


def test_overlap_components_brute_force(spark):
    pairs = [(1, "a"), (1, "b"), (2, "b"), (3, "c"), (4, "d"), (4, "a")]
    edges = spark.createDataFrame(pairs * 3, "left_entity long, right_entity string")
    got = {(r["side"], r["node"]): r["component"] for r in C.overlap_components(edges).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for d, lab in pairs:
        parent[find(("duration", str(d)))] = find(("label", lab))
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        comp = min(n[1] for n in members if n[0] == "label")
        for n in members:
            want[n] = comp
    assert got == want


def test_components_of_a_long_chain_take_few_passes(spark, tmp_path):
    import random

    order = list(range(1000))
    random.Random(3).shuffle(order)
    chain = [(d, f"label {n:04}") for d, i in enumerate(order[:-1]) for n in (i, order[d + 1])]
    edges = spark.createDataFrame([*chain, (5000, "alone")], "left_entity long, right_entity string")
    got = C.overlap_components(edges).groupBy("component").count().collect()
    assert {(r["component"], r["count"]) for r in got} == {("label 0000", 1999), ("alone", 2)}
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r["component"] for r in components(links, str(tmp_path / "search")).collect()} == {0}
    assert len(list((tmp_path / "search").glob("links-*"))) < 15


def test_frequent_entities_are_joined_where_their_rows_are(spark, monkeypatch):
    monkeypatch.setattr(C, "HOT_ENTITIES", 2)
    rows = [(1, "a")] * 80 + [(2, "a")] * 9 + [(3, "b")] * 5 + [(4, "c")] * 3 + [(5, "c")] * 2
    edges = spark.createDataFrame(rows, "left_entity long, right_entity string")
    got = C.threshold_edges(edges).groupBy("left_entity").count().collect()
    assert {r["left_entity"]: r["count"] for r in got} == {1: 80, 2: 9, 3: 5, 4: 3}


def test_sample_rows_size_determinism_and_copies(spark):
    rows = [{"flow_id": i // 2 if i < 20 else i, "label": "x"} for i in range(200)]
    df = flows_from(spark, rows).withColumn("ingested_at", F.lit(None).cast("timestamp"))
    a = sorted(tuple(r) for r in explore.sample_rows(df, 50, seed=7).collect())
    b = sorted(tuple(r) for r in explore.sample_rows(df.repartition(7), 50, seed=7).collect())
    assert len(a) == 50 and a == b
    assert len(explore.sample_rows(df, 1000, seed=7).collect()) == 200
    small = explore.sample_rows(df.limit(3), 10, seed=1).collect()
    assert len(small) == 3


def test_sample_rows_weights_copies_by_their_number(spark):
    """A key with many copies is drawn in proportion to its copies: 6,000
    copies of one key, 3,000 of another and 1,000 single rows; a draw of
    2,000 should hold about 1,200, 600 and 200 of them."""
    hot = spark.range(6000).select(F.lit(-1).cast("long").alias("flow_id"))
    warm = spark.range(3000).select(F.lit(-2).cast("long").alias("flow_id"))
    single = spark.range(1000).select(F.col("id").alias("flow_id"))
    df = hot.unionByName(warm).unionByName(single).withColumn("ingested_at", F.lit(None).cast("timestamp"))
    got = explore.sample_rows(df, 2000, seed=11)
    counts = {r["g"]: r["n"] for r in got.groupBy(F.least("flow_id", F.lit(0)).alias("g")).agg(F.count("*").alias("n")).collect()}
    assert sum(counts.values()) == 2000
    for g, want in ((-1, 1200), (-2, 600), (0, 200)):
        sd = math.sqrt(2000 * (want / 2000) * (1 - want / 2000))
        assert abs(counts.get(g, 0) - want) < 5 * sd, (g, counts)
    assert counts[-1] <= 6000 and counts[-2] <= 3000


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 7 % 1000).alias("v"))
    numbered = explore.number_rows(df.orderBy("v")).orderBy("position").collect()
    assert [r["position"] for r in numbered] == list(range(1, 1001))
    assert [r["v"] for r in numbered] == list(range(1000))


def test_clean_line_examples(spark):
    df = spark.createDataFrame([(" a\t b\tc \r",), ("1\t\t3",), ("DoS  Hulk\t2",), ("",)], "line string")
    got = [r[0] for r in df.select(clean_line("line")).collect()]
    assert got == ["a\tb\tc", "1\t3", "DoS\tHulk\t2", ""]


def test_csv_fields_quotes(spark):
    df = spark.createDataFrame([('1,"a,b","say ""hi""","c,d"',), (",",), ("",)], "line string")
    got = [r[0] for r in df.select(csv_fields("line")).collect()]
    assert got == [["1", "a,b", 'say "hi"', "c,d"], ["", ""], [""]]


def test_canonical_label_folds_white_space_and_case(spark):
    # Made-up label spellings for the test.
    df = spark.createDataFrame([(" dos\t hulk ",), ("DoS Hulk",), ("BENIGN",)], "label string")
    assert [r[0] for r in df.select(canonical_label("label")).collect()] == ["DOS HULK", "DOS HULK", "BENIGN"]


@pytest.mark.parametrize("n_rows", [1, 2])
def test_iterative_trim_tiny_groups(spark, n_rows):
    rows = [{"flow_id": i, "label": "g", "flow_bytes_s": float(i)} for i in range(n_rows)]
    r = signals.iterative_outlier_trim(flows_from(spark, rows)).collect()[0]
    assert (r["kept_rows"], r["removed_rows"], r["rounds"]) == (n_rows, 0, 0)


def test_cluster_medians_build_no_table_of_signatures_and_values(spark, monkeypatch):
    """Each table that is stored on the way stays far below their product."""
    sizes, store = {}, C.stored

    def stored(df, path):
        table = store(df, path)
        sizes[os.path.basename(path)] = table.count()
        return table

    monkeypatch.setattr(C, "stored", stored)
    rows = [(d, "abcdefg"[k], 2 ** (d % 40) + d) for d in range(120) for k in range(7) for _ in range(1 + (d >> k & 1))]
    df = spark.createDataFrame(rows, "flow_duration long, label string, fwd_bytes long")
    found = C.cluster_outcomes(C.build_edges(df), df, min_count=3).collect()
    for row in found:
        own = sorted(v for d, k, _ in rows if d == row[0] for _, x, v in rows if x == k)
        assert (row[1], row[3]) == (len(own), (own[(len(own) - 1) // 2] + own[len(own) // 2]) / 2)
    assert len(found) == 120 and max(sizes.values()) <= 7 * 120


def test_join_outcomes_are_made_without_a_shuffle_of_pairs(spark):
    df = eight_rows(spark)
    found = C.join_outcomes(C.build_edges(df), df)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"keys=\[_sig#\d+, _value#\d+|hashpartitioning\(_sig#\d+, _value", plan)
    assert plan.index("Generate") < plan.index("Join") < plan.index("Exchange")


def test_join_outcomes_of_many_entities_with_one_signature(spark, monkeypatch):
    monkeypatch.setattr(C, "GROUPED", 7)
    df = spark.range(300).selectExpr("id div 3 flow_duration", "'a' label", "id % 5 fwd_bytes")
    found = C.join_outcomes(C.build_edges(df), df, min_count=3).collect()
    assert sorted(map(tuple, found)) == [(d, v, 180) for d in range(100) for v in range(5)]


def test_cluster_medians_repeat_no_values_to_spread_a_join(spark, monkeypatch):
    """Only results of signatures are repeated for a salted join, not all values."""
    repeated, join = [], C._salted_join

    def salted_join(left, right, *args):
        repeated.append(right.count())
        return join(left, right, *args)

    monkeypatch.setattr(C, "_salted_join", salted_join)
    rows = [(d % 4, "ab"[d % 2], d) for d in range(400)]
    df = spark.createDataFrame(rows, "flow_duration long, label string, fwd_bytes long")
    found = C.cluster_outcomes(C.build_edges(df), df, min_count=3).collect()
    assert sorted((r[0], r[1], r[3]) for r in found) == [(d, 20_000, 199.0 + d % 2) for d in range(4)]
    assert max(repeated) <= 4
