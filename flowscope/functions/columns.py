"""Reusable Column expressions.

Everything here is built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowscope.schema import BENIGN

# ASCII white space as the line tools understand it: space, tab, line feed,
# vertical tab, form feed, carriage return. A non-breaking space is not in it.
WS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: str | Column) -> Column:
    """Delete every carriage return."""
    return F.regexp_replace(_col(c), "\\r", "")


def strip_trailing_cr(c: str | Column) -> Column:
    """Drop one carriage return at the end of a line."""
    return F.regexp_replace(_col(c), "\\r\\z", "")


def trim_blanks(c: str | Column) -> Column:
    """Remove leading and trailing ASCII white space (spaces, tabs, CR, LF, VT, FF)."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def trim_spaces_tabs(c: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs only."""
    return F.regexp_replace(_col(c), "^[ \\t]+|[ \\t]+$", "")


def clean_line(c: str | Column) -> Column:
    """Normalise a raw line, in order: delete carriage returns, trim white space,
    and turn every run of two or more white-space characters into one tab."""
    return F.regexp_replace(trim_blanks(strip_cr(c)), f"{WS}{{2,}}", "\t")


def canonical_label(c: str | Column) -> Column:
    """Label key: every run of Unicode white space (tab and non-breaking space
    included) becomes one space, then the text is trimmed and upper-cased."""
    return F.upper(F.trim(F.regexp_replace(_col(c), "(?U)\\s+", " ")))


def contains_ci(c: str | Column, text: str) -> Column:
    """True when ``text`` occurs in the column ignoring letter case; NULL gives False."""
    return F.coalesce(F.lower(_col(c)).contains(text.lower()), F.lit(False))


def is_malicious(label: str | Column = "label", benign: str = BENIGN) -> Column:
    """1 unless the label equals the benign label exactly; a NULL label gives 0."""
    lab = _col(label)
    return F.when(lab.isNull() | (lab == F.lit(benign)), F.lit(0)).otherwise(F.lit(1)).cast("int")


def is_finite(c: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    x = _col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_zero(c: str | Column) -> Column:
    """The value as a double, with NULL, NaN and infinities counted as 0."""
    x = _col(c).cast("double")
    return F.when(is_finite(x), x).otherwise(F.lit(0.0))


def finite_or_null(c: str | Column) -> Column:
    """The value as a double, NULL unless it is finite."""
    x = _col(c).cast("double")
    return F.when(is_finite(x), x)


def magnitude_band(c: str | Column, steps: int) -> Column:
    """A whole number that never falls as a value grows: it counts the steps from
    0, with ``steps`` of them each time the value doubles. So even values of
    very different size fall into few bands. The value must be finite."""
    x = _col(c).cast("double")
    size = F.floor(F.log2(F.abs(x) + 1) * steps)
    return F.when(x < 0, -size).otherwise(size).cast("int")


def utc_hour(ts: str | Column) -> Column:
    """Truncate a timestamp to the hour in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


# One CSV field: a double-quoted part (a doubled quote stands for one quote)
# with any text up to the next comma, or a run of characters other than the
# comma. The look-behind anchors each field at the start of the line or just
# after a separating comma. The possessive runs read a quoted part of any length
# without recursion.
_CSV_FIELD = '(?<=^|,)("[^"]*+(?:""[^"]*+)*+"[^,]*|[^,]*)'
_QUOTED = '^"([^"]*+(?:""[^"]*+)*+)"(.*)$'


def csv_fields(c: str | Column) -> Column:
    """Split a comma-separated line into fields, honouring double-quote quoting.

    Commas inside quotes do not split; a quoted field loses its surrounding
    quotes, each doubled quote inside becomes one quote, and text after the
    closing quote is kept. Blanks are kept.
    """
    raw = F.regexp_extract_all(_col(c), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(_QUOTED),
            F.concat(
                F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(f, _QUOTED, 2),
            ),
        ).otherwise(f),
    )


# The same for text typed by people: blanks may stand before a quoted part, and
# a quote that is never closed ends with the line.
_RAW_FIELD = '(?<=^|,)([ \\t]*"[^"]*+(?:""[^"]*+)*+(?:"[^,]*|\\z)|[^,]*)'
_OPEN_QUOTED = '(?s)\\A"([^"]*+(?:""[^"]*+)*+)(?:"(.*))?\\z'


def raw_csv_fields(c: str | Column) -> Column:
    """Split a comma-separated line into fields with their quotes and blanks."""
    return F.regexp_extract_all(_col(c), F.lit(_RAW_FIELD), 1)


def field_value(c: str | Column, quoted: Column) -> Column:
    """A field's text without surrounding white space, inside or outside quotes;
    NULL when nothing is left. Quotes are text unless ``quoted``."""
    text = trim_blanks(c)
    inner = F.replace(F.regexp_extract(text, _OPEN_QUOTED, 1), F.lit('""'), F.lit('"'))
    bare = trim_blanks(F.concat(inner, F.coalesce(F.regexp_extract(text, _OPEN_QUOTED, 2), F.lit(""))))
    return F.nullif(F.when(quoted & text.startswith('"'), bare).otherwise(text), F.lit(""))


def delimited_fields(line: str | Column, is_csv: Column) -> Column:
    """Fields of a line: quoted CSV splitting when ``is_csv``, else split on tabs."""
    return F.when(is_csv, csv_fields(line)).otherwise(F.split(_col(line), "\t", -1))
