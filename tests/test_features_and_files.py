"""Feature separation and correlation, raw text files, flood bursts and the
curated table. All rows and files are made up for these tests."""

from __future__ import annotations

import gzip
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowscope.operators import features, traffic
from flowscope.plans import curated, profiles, reports
from flowscope.schema import FEATURE_NAMES
from flowscope.sources import delimited, tables
from flowscope.sources.versions import current_version
from tests.conftest import duck


def best_cut(values, bad):
    """Every value tried as the cut-off."""
    ok = np.isfinite(values)
    m, b = values[ok & bad], values[ok & ~bad]
    if not len(m) or not len(b):
        return None
    return max(abs((m <= t).mean() - (b <= t).mean()) for t in values[ok])


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_separation_of_all_features(spark, data, request):
    folder = request.getfixturevalue(data)
    frame = tables.flow_records(spark, folder).filter("label is not null").toPandas()
    bad = (frame.label != "BENIGN").to_numpy()
    found = {r.feature: r for r in profiles.feature_separation(spark, folder).collect()}
    assert set(found) == set(FEATURE_NAMES)
    expected = dict(duck(folder).execute(profiles.FEATURE_SEPARATION_SQL).fetchall())
    for name in FEATURE_NAMES:
        r, values = found[name], frame[name].to_numpy(float)
        assert r.separation == pytest.approx(best_cut(values, bad), abs=1e-12)
        assert r.separation == pytest.approx(expected[name], abs=1e-12)
        ok = np.isfinite(values)
        assert r.malicious_share == pytest.approx((values[ok & bad] <= r.threshold).mean())
        assert r.benign_share == pytest.approx((values[ok & ~bad] <= r.threshold).mean())


def test_separation_without_rows_of_both_kinds(spark, tmp_path):
    rows = [("BENIGN", 1.0, 5.0, 1.0), ("x", math.nan, 5.0, 2.0), (None, 2.0, 1.0, 3.0), ("x", None, 5.0, 2.0)]
    df = spark.createDataFrame(rows, "label string, a double, b double, c double")
    found = {r.feature: tuple(r)[1:] for r in features.feature_separation(df, str(tmp_path / "one"), "abc").collect()}
    assert found == {"a": (None,) * 4, "b": (0.0, 5.0, 1.0, 1.0), "c": (1.0, 1.0, 0.0, 1.0)}
    none = features.feature_separation(df.limit(0), str(tmp_path / "two"), "abc").collect()
    assert sorted(map(tuple, none)) == [(x, None, None, None, None) for x in "abc"]


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_correlation_of_all_pairs(spark, data, request):
    folder = request.getfixturevalue(data)
    df = tables.flow_records(spark, folder)
    values = df.select(*FEATURE_NAMES).toPandas().to_numpy(float)
    found = {(r.feature_a, r.feature_b): r for r in features.feature_correlations(df.repartition(7)).collect()}
    assert len(found) == 3003
    for (a, b), r in found.items():
        i, j = FEATURE_NAMES.index(a), FEATURE_NAMES.index(b)
        assert i < j
        x, y = values[np.isfinite(values[:, i]) & np.isfinite(values[:, j])][:, [i, j]].T
        assert r.rows == len(x)
        if len(x) and np.ptp(x) and np.ptp(y):
            assert r.correlation == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
        else:
            assert r.correlation is None


def test_correlation_of_copies_constants_and_gaps(spark):
    draw = random.Random(4)
    rows = []
    for i in range(400):
        x = 1e6 + draw.random()
        # c is 0.1 wherever d is present, and varies elsewhere
        rows.append((x, x, draw.random() if i % 2 else 0.1, None if i % 2 else draw.random(), 7.7, math.inf))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double, f double").repartition(5)
    found = {r.feature_a + r.feature_b: (r.rows, r.correlation) for r in features.feature_correlations(df, "abcdef").collect()}
    assert found["ab"] == (400, pytest.approx(1, abs=1e-12))
    assert found["cd"] == (200, None) and found["ae"] == (400, None) and found["af"] == (0, None)
    assert {r.rows for r in features.feature_correlations(df.limit(0), "abc").collect()} == {0}


def test_bursts_join_neighbouring_windows(spark):
    minute = lambda m: f"2026-03-02 {m // 60:02d}:{m % 60:02d}:00"
    rows = [(80, minute(0), "BENIGN"), (80, minute(600), None)] + [(443, minute(m), "x") for m in range(0, 600, 10)]
    rows += [(80, minute(m), "x" if m % 2 else "BENIGN") for m in (101, 102, 103, 109, 110, 111, 119, 130, 131, 132)]
    rows += [(None, minute(5), "x")] * 9 + [(22, None, "x")] * 9
    df = spark.createDataFrame(rows, "dst_port long, flow_start string, label string").withColumn("flow_start", F.to_timestamp("flow_start"))
    found = [(r.dst_port, str(r.burst_start)[11:16], str(r.burst_end)[11:16], r.flows, r.peak_flows, r.malicious_flows) for r in traffic.port_flood_bursts(df).collect()]
    assert sorted(found) == [(80, "01:40", "02:00", 7, 4, 5), (80, "02:10", "02:20", 3, 3, 1)]
    assert traffic.port_flood_bursts(df.limit(0)).count() == 0


def raw_files(folder):
    """Files with columns in different order, quotes, gaps and bad numbers."""
    (folder / "lab" / "one").mkdir(parents=True)
    (folder / "lab" / "one" / "a.csv").write_bytes(
        b" Destination Port, Flow Duration,Label\r\n80,10,BENIGN\r\n80, 20 ,\"BENIGN\"\r\n\r\n 443 ,30, \"DoS, \"\"big\"\"\" \r\n"
        b"80,x,BENIGN\n80,5\n70000,5,BENIGN\n+53,-4,\"open, to the end\n53,9,\"\"\n"
    )
    (folder / "b.tsv").write_text("Label\tflag\tFlow Duration\tDestination Port\n\"BENIGN\"\t\t7\t80\nBENIGN\t1\t8\t80")
    with gzip.open(folder / "c.csv.gz", "wt") as f:
        f.write("Flow Duration,Label\n1,BENIGN\n")
    (folder / "empty.csv").write_text("")


def test_report_from_raw_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    raw_files(tmp_path / "in")
    found = {r.is_malicious: tuple(r)[1:] for r in reports.raw_file_traffic_report(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert found == {0: (pytest.approx(38 / 3), pytest.approx((124 / 3) ** 0.5), 20, 8), 1: (11.0, pytest.approx(301**0.5), 30, -4)}
    read = lambda name: [tuple(r) for r in delimited.read_csv(spark, str(tmp_path / "out" / name)).collect()]
    assert read("freq_label") == [("BENIGN", 3), ('"BENIGN"', 1), ('DoS, "big"', 1), ("open, to the end", 1)]
    assert read("top_ports") == [(80, 4, 1), (53, 1, 2), (443, 1, 3)]
    assert read("shape") == [(12, 4)]


def test_lines_keep_their_numbers_when_files_are_split(spark, tmp_path):
    (tmp_path / "in").mkdir()
    texts = {f"{i}.csv": [f"{i}-{j}" + "x" * (j % 50) for j in range(1 + i * 300)] for i in range(4)}
    for name, lines in texts.items():
        (tmp_path / "in" / name).write_text("\n".join(lines) + "\n" * (len(lines) % 2))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = delimited.read_text_lines(spark, str(tmp_path / "in"), root=str(tmp_path / "in"))
        found = sorted((r.file_name, r.line_no, r.line) for r in rows.collect())
        assert rows.rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted((name, n, line) for name, lines in texts.items() for n, line in enumerate(lines, 1))


def test_column_names_lose_white_space_and_stay_unique(spark, tmp_path):
    df = spark.createDataFrame([(1, 2, 3, 4)], [" a", "b\t", "A ", "a_2"])
    assert delimited.clean_column_names(df).columns == ["a", "b", "A_2", "a_2_2"]
    (tmp_path / "x.csv").write_text(" Flow Duration ,Label\n1,x\n")
    assert delimited.read_csv(spark, str(tmp_path), clean_names=True).columns == ["Flow Duration", "Label"]


def test_curated_table_is_replaced_as_a_whole(spark, odd, tmp_path):
    base = str(tmp_path / "curated")
    first = sorted(map(str, curated.curated_flow_table(spark, odd, base).collect()))
    before = current_version(spark, base)
    assert sorted(map(str, curated.curated_flow_table(spark, odd, base).collect())) == first
    version = current_version(spark, base)
    assert version != before
    flows, aside = (spark.read.parquet(f"{version}/{name}") for name in ("flows", "quarantine"))
    assert set(FEATURE_NAMES) <= set(flows.columns)
    ids = [r.flow_id for r in flows.select("flow_id").union(aside.select("flow_id")).collect()]
    assert len(ids) == len(set(ids)) == tables.flow_records(spark, odd).select("flow_id").distinct().count()
    assert aside.filter("reason is null or reason = ''").count() == 0
