"""Hosts and attacks, against plain versions on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from flowscope.operators.rarity import learn_rarity, rarity
from flowscope.plans import hosts, models
from flowscope.schema import BENIGN
from tests.conftest import duck

T0 = dt.datetime(2026, 3, 2)
SCHEMA = "flow_id long, src_addr string, dst_addr string, flow_start timestamp, label string, dst_port long"


def spread(attacks: list[tuple[str, str, int]]) -> dict[str, int]:
    """Hops per host, by trying every chain one attack at a time."""
    names = {h for a in attacks for h in a[:2]}
    sent = {h: min((t for s, _, t in attacks if s == h), default=None) for h in names}
    hit = {h: min((t for _, d, t in attacks if d == h), default=None) for h in names}
    ends = {(h, -1) for h in names if hit[h] is None or (sent[h] is not None and sent[h] <= hit[h])}
    hops, turn = {h: 0 for h, _ in ends}, 0
    while ends:
        turn += 1
        ends = {(d, t) for s, d, t in attacks for h, since in ends if s == h and t > since}
        for h, _ in ends:
            hops.setdefault(h, turn)
    return hops


def test_report_lists_the_worst_hosts(spark, sf0001, tmp_out):
    every = [r.asDict() for r in hosts.host_threat_report(spark, sf0001, tmp_out).collect()]
    want = sorted(every, key=lambda r: (-r["attacks_sent"], r["host"]))[:20]
    got = spark.read.option("header", True).csv(f"{tmp_out}/top_attackers").collect()
    assert [(int(r["rank"]), r["host"]) for r in got] == [(i + 1, r["host"]) for i, r in enumerate(want)]


def test_rare_values_score_higher(spark):
    usual = spark.createDataFrame([(i, 100.0 + i % 3, None) for i in range(50)], "id long, a double, b double")
    odd = [(1, 101.0, None), (2, 1e6, None), (3, 1e6, 5.0), (4, float("nan"), float("inf"))]
    got = {r["id"]: r["score"] for r in rarity(spark.createDataFrame(odd, usual.schema), learn_rarity(usual, ["a", "b"]), ["a", "b"], "id").collect()}
    assert got[1] < got[2] < got[3] and got[1] < got[4]


def test_attacks_depart_from_benign_traffic(spark, sf001):
    scores = {r["flow_id"]: r["score"] for r in models.unseen_attack_detector(spark, sf001).collect()}
    latest = duck(sf001).execute("SELECT flow_id, arg_max(coalesce(label, ''), ingested_at) FROM flow_records GROUP BY flow_id").fetchall()
    labels = {i: " ".join(label.split()).upper() for i, label in latest if i % 5 == 0 and label}
    assert set(scores) == set(labels)
    attacks, benign = ([scores[i] for i in labels if (labels[i] == BENIGN) == same] for same in (False, True))
    wins = sum((a > b) + (a == b) / 2 for a in attacks for b in benign)
    assert wins / len(attacks) / len(benign) >= 0.7
