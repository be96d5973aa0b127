"""Row filters and flags: validity, quality rules, the malicious flag."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.functions import contains_ci, is_malicious
from flowscope.schema import BENIGN

MAX_PORT = 65535
QUALITY_KEYS = ("flow_duration", "fwd_packets", "bwd_packets")
QUALITY_BOUNDS = {
    "dst_port": (0, 1_000_000),
    "fwd_bytes": (0, 100_000_000),
    "bwd_bytes": (0, 100_000_000),
}
TEST_TEXT = "test"
TEST_COLUMNS = ("label", "capture_file")


def valid_condition(label: str = "label", port: str = "dst_port", duration: str = "flow_duration") -> Column:
    """Label, port and duration present and the port in 0..65535."""
    return (
        F.col(label).isNotNull()
        & F.col(port).isNotNull()
        & F.col(duration).isNotNull()
        & F.col(port).between(0, MAX_PORT)
    )


def valid_flows(df: DataFrame, label: str = "label", port: str = "dst_port", duration: str = "flow_duration") -> DataFrame:
    """Keep flows with a label, a destination port in 0..65535 and a duration.

    Negative or zero durations and blank labels pass; only missing values and
    out-of-range ports are rejected.
    """
    return df.filter(valid_condition(label, port, duration))


def keys_condition(cols: Sequence[str] = QUALITY_KEYS) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_keys(df: DataFrame, cols: Sequence[str] = QUALITY_KEYS) -> DataFrame:
    """Keep rows where every column in ``cols`` is present."""
    return df.filter(keys_condition(cols))


def ranges_condition(bounds: Mapping[str, tuple[float, float]] = QUALITY_BOUNDS) -> Column:
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        # between() is NULL for a NULL value, and coalesce turns that into a failure.
        cond = cond & F.coalesce(F.col(c).between(lo, hi), F.lit(False))
    return cond


def require_ranges(df: DataFrame, bounds: Mapping[str, tuple[float, float]] = QUALITY_BOUNDS) -> DataFrame:
    """Keep rows whose columns lie in inclusive bounds; a NULL fails."""
    return df.filter(ranges_condition(bounds))


def no_text_condition(text: str | None = TEST_TEXT, cols: Sequence[str] = TEST_COLUMNS) -> Column:
    if text is None:
        return F.lit(True)
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~contains_ci(c, text)
    return cond


def drop_rows_containing(df: DataFrame, text: str | None = TEST_TEXT, cols: Sequence[str] = TEST_COLUMNS) -> DataFrame:
    """Drop a row when ``text`` occurs in any of ``cols``, ignoring case.

    With the defaults this removes every flow whose label or capture file
    mentions 'test' - including a whole attack class whose name contains it.
    ``text=None`` keeps everything.
    """
    return df.filter(no_text_condition(text, cols))


def quality_condition(
    keys: Sequence[str] = QUALITY_KEYS,
    bounds: Mapping[str, tuple[float, float]] = QUALITY_BOUNDS,
    text: str | None = TEST_TEXT,
    text_cols: Sequence[str] = TEST_COLUMNS,
) -> Column:
    return keys_condition(keys) & ranges_condition(bounds) & no_text_condition(text, text_cols)


def quality_filter(
    df: DataFrame,
    keys: Sequence[str] = QUALITY_KEYS,
    bounds: Mapping[str, tuple[float, float]] = QUALITY_BOUNDS,
    text: str | None = TEST_TEXT,
    text_cols: Sequence[str] = TEST_COLUMNS,
) -> DataFrame:
    """Required keys, plausible ranges and no test text, in one filter.

    The label itself may be NULL; all columns pass through.
    """
    return df.filter(quality_condition(keys, bounds, text, text_cols))


def flag_malicious(df: DataFrame, label: str = "label", benign: str = BENIGN) -> DataFrame:
    """Add ``is_malicious``: 0 for the exact benign label (or a NULL label), else 1."""
    return df.withColumn("is_malicious", is_malicious(label, benign))


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)
