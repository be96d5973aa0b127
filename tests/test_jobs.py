"""Jobs whose result SQL cannot state exactly: estimates within their error
bounds, iterative trimming against a brute-force loop, resumable loads,
idempotent merges, write round trips and held-out model accuracy."""

from __future__ import annotations

import math
import os
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowscope.plans import clusters, flows, lines, models, profiles
from flowscope.schema import BENIGN
from tests.conftest import duck


def records(data_dir: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(data_dir, "flow_records.parquet")).to_pandas()


def valid(df: pd.DataFrame) -> pd.DataFrame:
    return df[df.label.notna() & df.dst_port.notna() & df.flow_duration.notna() & df.dst_port.between(0, 65535)]


def test_approx_distinct_ports_within_5_percent(spark, sf001):
    exact = valid(records(sf001)).groupby("label").dst_port.nunique()
    got = {r["label"]: r["distinct_ports"] for r in profiles.approx_distinct_ports(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    for label, n in exact.items():
        assert abs(got[label] - n) <= round(0.05 * n), (label, got[label], n)


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    v = valid(records(sf001))
    got = {r["label"]: r for r in profiles.approx_duration_quantiles(spark, sf001).collect()}
    for label, grp in v.groupby("label"):
        vals = np.sort(grp.flow_duration.to_numpy())
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = vals[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = vals[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= got[label][col] <= hi, (label, col)


def test_approx_cluster_medians_within_rank_bounds(spark, sf001):
    con = duck(sf001)
    pairs = con.execute(
        """
        WITH e AS (SELECT flow_duration, label FROM flow_records WHERE flow_duration IS NOT NULL AND label IS NOT NULL),
             s AS (SELECT flow_duration FROM e GROUP BY 1 HAVING count(*) >= 3)
        SELECT e.flow_duration, r.fwd_bytes, count(*) AS n FROM e JOIN flow_records r
          ON r.label = e.label AND r.fwd_bytes IS NOT NULL
        WHERE e.flow_duration IN (SELECT flow_duration FROM s) GROUP BY 1, 2
        """
    ).df()
    got = {r["flow_duration"]: r for r in clusters.approx_cluster_medians(spark, sf001).collect()}
    for d, grp in pairs.groupby("flow_duration"):
        grp = grp.sort_values("fwd_bytes")
        cum = grp.n.cumsum().to_numpy()
        total = int(cum[-1])

        def at(rank):
            return grp.fwd_bytes.to_numpy()[np.searchsorted(cum, rank)]

        assert got[d]["count"] == total
        assert at(math.ceil(0.49 * total)) <= got[d]["median"] <= at(math.ceil(0.51 * total))


def test_heavy_hitters_bounds(spark, sf001):
    df = records(sf001)
    n = len(df)
    counts = df.dst_port.value_counts()
    got = {r["dst_port"]: r["approx_count"] for r in profiles.heavy_hitter_ports(spark, sf001).collect()}
    for port, c in counts.items():
        if c >= 0.01 * n:
            assert port in got
        if c < 0.005 * n:
            assert port not in got
    for port, c in got.items():
        assert abs(c - counts[port]) <= 0.001 * n


def brute_trim(values: np.ndarray):
    kept = values.copy()
    rounds = 0
    while True:
        m, s = kept.mean(), kept.std()
        if s == 0:
            break
        keep = ~((kept - m) / s > 3)
        if keep.all():
            break
        kept = kept[keep]
        rounds += 1
    return len(kept), len(values) - len(kept), rounds, kept.mean(), kept.std()


def test_iterative_trim_matches_brute_force(spark, sf001):
    df = records(sf001)
    df = df[df.label.notna() & np.isfinite(df.flow_bytes_s.astype(float))]
    got = {r["label"]: r for r in flows.iterative_outlier_trim(spark, sf001).collect()}
    assert set(got) == set(df.label.unique())
    for label, grp in df.groupby("label"):
        kept, removed, rounds, mean, std = brute_trim(grp.flow_bytes_s.to_numpy(dtype=float))
        r = got[label]
        assert (r["kept_rows"], r["removed_rows"], r["rounds"]) == (kept, removed, rounds), label
        assert math.isclose(r["final_mean"], mean, rel_tol=1e-9)
        assert math.isclose(r["final_std"], std, rel_tol=1e-6, abs_tol=1e-9)


def test_zscore_flags_only_upper_tail(spark, sf001):
    out = flows.flow_zscore_outliers(spark, sf001).collect()
    assert all(r["z"] > 3 for r in out)


def test_write_report_csv_round_trip_of_awkward_labels(spark, tmp_out):
    from flowscope.sources import delimited, sinks

    # Made-up labels with blanks, tabs, commas and quotes.
    rows = [(" lead", 5), ("trail ", 4), ("a\tb", 3), ('say "x", y', 2), (None, 1), ("", 1)]
    df = spark.createDataFrame(rows, "label string, count long")
    target = os.path.join(tmp_out, "report")
    sinks.write_csv_report(df, target)
    sinks.write_csv_report(df, target)
    files = [f for f in os.listdir(target) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(target, files[0]), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == "label,count"
    back = delimited.read_csv(spark, target, schema=df.schema)
    assert [tuple(r) for r in back.collect()] == rows


def test_write_delimited_table_round_trip(spark, odd):
    back = flows.write_delimited_table(spark, odd)
    src = spark.read.parquet(os.path.join(odd, "flow_records.parquet")).select(*flows.WRITE_DELIMITED_COLUMNS)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_ingest_fails_loudly_on_missing_input(spark, tmp_out):
    with pytest.raises(FileNotFoundError):
        lines.ingest_flow_files(spark, os.path.join(tmp_out, "missing"))


def test_classifiers_meet_held_out_targets(spark, sf001):
    truth = models.training_frame(spark.read.parquet(os.path.join(sf001, "flow_records.parquet"))).filter("test")
    truth = truth.select("flow_id", "label_key", "is_malicious")
    binary = models.malicious_flow_classifier(spark, sf001).join(truth, "flow_id").toPandas()
    assert (binary.prediction == binary.is_malicious).mean() >= 0.95
    mal = binary[binary.is_malicious == 1]
    assert (mal.prediction == 1).mean() >= 0.80
    assert binary.score.between(0, 1).all()
    multi = models.attack_class_classifier(spark, sf001).join(truth, "flow_id").toPandas()
    assert (multi.predicted_label == multi.label_key).mean() >= 0.95
    for label, grp in multi.groupby("label_key"):
        if len(grp) >= 50:
            assert (grp.predicted_label == label).mean() >= 0.5, label
    assert BENIGN in set(multi.predicted_label)


@pytest.mark.parametrize("query, trainer", [("malicious_flow_classifier", "train_malicious_model"), ("attack_class_classifier", "train_class_model")])
def test_classifiers_train_in_few_tasks(spark, sf001, tmp_out, monkeypatch, query, trainer):
    class Seen(Exception):
        pass

    def train_nothing(train):
        raise Seen(train.rdd.getNumPartitions(), train.count())

    monkeypatch.setattr(models, trainer, train_nothing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        with pytest.raises(Seen) as seen:
            getattr(models, query)(spark, sf001, tmp_out)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    tasks, rows = seen.value.args
    assert tasks <= spark.sparkContext.defaultParallelism
    labelled = records(sf001).sort_values("ingested_at").drop_duplicates("flow_id", keep="last").dropna(subset=["label"])
    assert rows == (labelled.flow_id % 5 != 0).sum()
