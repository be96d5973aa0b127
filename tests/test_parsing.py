"""Line parsing against a brute-force Python reading of the same rules:
header handling, quoted CSV splitting, typed fields and quarantine."""

from __future__ import annotations

import csv
import os
import re

import pyarrow.parquet as pq
import pytest

from flowscope.operators import ingest
from flowscope.operators import lines as L
from flowscope.schema import FEATURES, LINE_FIELDS
from flowscope.sources import delimited, sinks
from tests.conftest import data_root

WS = " \t\n\r\x0b\x0c"
LONG = re.compile(r"^[+-]?[0-9]+$")
DOUBLE = re.compile(r"^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity|NaN)$")


def split_fields(name: str, text: str) -> list[str]:
    if name.endswith(".csv"):
        return next(csv.reader([text], quotechar='"', doublequote=True, strict=False)) if text else [""]
    return text.split("\t")


def data_lines(rows):
    headers = {r["file_name"]: r["line"].rstrip("\r").strip(" \t") for r in rows if r["line_no"] == 1}
    for r in rows:
        if r["line_no"] == 1:
            continue
        text = re.sub(r"\r$", "", r["line"]).strip(" \t")
        if text == "" or text == headers.get(r["file_name"]):
            continue
        yield r, text


def brute_ingest(rows):
    out = {}
    for r, text in data_lines(rows):
        fields = [f.strip(WS) for f in split_fields(r["file_name"], text)]
        ok = len(fields) == LINE_FIELDS
        if ok:
            for (name, t), f in zip(FEATURES, fields):
                if f == "":
                    continue
                pat = DOUBLE if t.typeName() == "double" else LONG
                if not pat.match(f):
                    ok = False
                    break
                if t.typeName() == "long" and not (-(2**63) <= int(f) < 2**63):
                    ok = False
                    break
        out[(r["file_name"], r["line_no"])] = ok
    return out


# Made-up delivered lines with the defects the parser must handle.
SYNTHETIC = [
    ("x.csv", 1, " Destination Port, Flow Duration, Label"),
    ("x.csv", 2, "80,5,\"BENIGN, retried\"\r"),
    ("x.csv", 3, ""),
    ("x.csv", 4, " Destination Port, Flow Duration, Label"),
    ("x.csv", 5, "  0,7,\"say \"\"hi\"\"\"  "),
    ("x.csv", 6, "abc,1"),
    ("y.tsv", 1, "Destination Port\tFlow Duration\tLabel\r"),
    ("y.tsv", 2, "\t443\t\t12\tDoS Hulk\t"),
    ("y.tsv", 3, "0\t99999999999999999999\tx"),
    ("y.tsv", 4, " 0\t-4\t"),
]


@pytest.fixture(scope="module")
def synthetic(spark):
    return spark.createDataFrame(SYNTHETIC, "file_name string, line_no long, line string")


def test_select_typed_synthetic(spark, synthetic):
    got = {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in L.select_typed(synthetic).collect()}
    assert got == {
        ("x.csv", 2): ("BENIGN, retried", 80, 5),
        ("x.csv", 5): ('say "hi"', 0, 7),
        ("x.csv", 6): ("1", None, 1),
        ("y.tsv", 2): ("DoS Hulk", 443, None),
        ("y.tsv", 3): ("x", 0, None),
        ("y.tsv", 4): ("-4", 0, -4),
    }


def test_lines_without_port_zero_synthetic(spark, synthetic):
    kept = {(r["file_name"], r["line_no"]) for r in L.lines_without_port_zero(synthetic).collect()}
    assert kept == {("x.csv", 2), ("x.csv", 3), ("x.csv", 4), ("x.csv", 6), ("y.tsv", 2)}


def test_convert_csv_to_tsv_synthetic(spark, synthetic):
    got = {r["line_no"]: r["tsv_line"] for r in L.convert_csv_to_tsv(synthetic).collect()}
    assert got[2] == "80\t5\tBENIGN, retried"
    assert got[3] == ""
    assert got[5] == '  0\t7\tsay "hi"  '
    assert set(got) == {1, 2, 3, 4, 5, 6}


def test_normalize_headers_repeats(spark):
    rows = [("a.csv", 1, " Fwd Header Length, Flow Bytes/s,Fwd Header Length,Label\r")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = [(r["position"], r["clean_name"], r["unique_name"]) for r in L.normalize_headers(df).orderBy("position").collect()]
    assert got == [
        (1, "Fwd Header Length", "fwd_header_length"),
        (2, "Flow Bytes/s", "flow_bytes_s"),
        (3, "Fwd Header Length", "fwd_header_length_2"),
        (4, "Label", "label"),
    ]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_ingest_matches_brute_force(spark, folder):
    path = os.path.join(data_root(), folder, "flow_lines.parquet")
    rows = pq.read_table(path).to_pylist()
    want = brute_ingest(rows)
    parsed = ingest.parse_flow_lines(spark.read.parquet(path)).select("file_name", "line_no", "loaded").collect()
    got = {(r["file_name"], r["line_no"]): r["loaded"] for r in parsed}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_convert_matches_python_csv(spark, folder):
    path = os.path.join(data_root(), folder, "flow_lines.parquet")
    rows = [r for r in pq.read_table(path).to_pylist() if r["file_name"].endswith(".csv")]
    want = {}
    for r in rows:
        text = re.sub(r"\r$", "", r["line"])
        want[(r["file_name"], r["line_no"])] = "\t".join(split_fields(r["file_name"], text))
    got = {(r["file_name"], r["line_no"]): r["tsv_line"] for r in L.convert_csv_to_tsv(spark.read.parquet(path)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_select_typed_matches_python(spark, folder):
    path = os.path.join(data_root(), folder, "flow_lines.parquet")
    rows = pq.read_table(path).to_pylist()

    def num(f):
        return int(f) if LONG.match(f) and -(2**63) <= int(f) < 2**63 else None

    want = {}
    for r, text in data_lines(rows):
        fields = [f.strip(WS) for f in split_fields(r["file_name"], text)]
        second = fields[1] if len(fields) > 1 else ""
        want[(r["file_name"], r["line_no"])] = (fields[-1] or None, num(fields[0]), num(second))
    got = {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in L.select_typed(spark.read.parquet(path)).collect()}
    assert got == want


def test_long_quoted_field_and_doubled_carriage_return(spark):
    from flowscope.functions import columns

    label = "x," * 50_000
    row = spark.createDataFrame([(f'1,"{label}""",2', "end\r\r")], "line string, other string")
    fields, rest = row.select(columns.csv_fields("line"), columns.strip_trailing_cr("other")).first()
    assert fields == ["1", label + '"', "2"]
    assert rest == "end\r"


def test_values_with_line_breaks_survive_a_round_trip(spark, tmp_path):
    rows = [(1, "two\nlines"), (2, "carriage\rreturn"), (3, "both\r\nof them"), (4, ""), (5, None), (6, 'a "quoted"\tvalue')]
    df = spark.createDataFrame(rows, "id long, label string")
    target = str(tmp_path / "table")
    sinks.write_delimited(df, target)
    back = delimited.read_tsv(spark, target, schema=df.schema, multi_line=True)
    assert sorted(map(tuple, back.collect())) == rows


def test_file_names_come_back_unchanged(spark, tmp_path):
    names = ["a b%1.csv", "c+d.csv", "plain.csv"]
    for name in names:
        (tmp_path / name).write_text("x\n")
    lines = delimited.read_text_lines(spark, str(tmp_path), root=str(tmp_path))
    assert sorted(r["file_name"] for r in lines.collect()) == names
