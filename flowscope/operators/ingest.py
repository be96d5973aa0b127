"""Parse delivered flow lines into the typed export schema, quarantining
lines that fail.

Rules: comma files split with double-quote quoting, tab files on tabs; a
trailing carriage return is dropped and the line trimmed of spaces and tabs
before splitting; fields are trimmed after unquoting. Line 1 is the header;
blank lines and repeats of the header are skipped. A data line loads when it
has exactly 79 fields and each of the first 78 is empty (NULL) or parses as
its column's type; otherwise it is quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions import trim_blanks
from flowscope.operators.lines import data_lines, quoted_split
from flowscope.schema import FEATURES, LINE_FIELDS

_LONG_TEXT = "^[+-]?[0-9]+$"
_DOUBLE_TEXT = "^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity|NaN)$"


def parse_flow_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parse result.

    Returns file_name, line_no, line, ``loaded`` (bool), ``reason`` (NULL when
    loaded) and the 79 typed columns of the export schema (meaningful only for
    loaded rows). One narrow projection: no shuffle beyond attaching each
    file's header.

    Each line's fields are parsed once as whole arrays, one per type (a
    single lambda over the array rather than 78 separate expressions), and
    the first field that fails its column's type is found with one array
    filter. The projection stays small enough to compile into the scan's
    generated code; a per-column expression tree of this width does not.
    """
    body = data_lines(lines)
    fields = F.transform(quoted_split(F.col("text")), trim_blanks)
    staged = body.select("file_name", "line_no", "line", fields.alias("_f"))
    longs = F.transform("_f", lambda x: F.when(x.rlike(_LONG_TEXT), x.try_cast("long")))
    doubles = F.transform("_f", lambda x: F.when(x.rlike(_DOUBLE_TEXT), x.try_cast("double")))
    typed = staged.select("file_name", "line_no", "line", "_f", longs.alias("_l"), doubles.alias("_d"))

    is_double = F.array(*[F.lit(t.typeName() == "double") for _, t in FEATURES])
    names = F.array(*[F.lit(name) for name, _ in FEATURES])
    bad = F.filter(
        F.sequence(F.lit(1), F.lit(len(FEATURES))),
        lambda i: (F.coalesce(F.try_element_at("_f", i), F.lit("")) != "")
        & F.when(F.element_at(is_double, i), F.try_element_at("_d", i))
        .otherwise(F.try_element_at("_l", i))
        .isNull(),
    )
    n = F.size("_f")
    first_bad = F.when(F.size(bad) > 0, F.concat(F.lit("bad value in "), F.element_at(names, F.element_at(bad, 1))))
    reason = F.when(n != LINE_FIELDS, F.concat(F.lit("expected 79 fields, found "), n.cast("string"))).otherwise(first_bad)

    cols = []
    for i, (name, t) in enumerate(FEATURES):
        parsed = "_d" if t.typeName() == "double" else "_l"
        cols.append(F.try_element_at(parsed, F.lit(i + 1)).cast(t).alias(name))
    label = F.try_element_at("_f", F.lit(LINE_FIELDS))
    cols.append(F.when(label != "", label).alias("label"))
    return typed.select("file_name", "line_no", "line", reason.alias("reason"), *cols).withColumn(
        "loaded", F.col("reason").isNull()
    )


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """Loaded lines: file_name, line_no and the typed export columns."""
    return parsed.filter("loaded").drop("line", "reason", "loaded")


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: file_name, line_no, the line as delivered, a reason."""
    return parsed.filter(~F.col("loaded")).select("file_name", "line_no", "line", "reason")


def load_summary(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per delivered file: data lines, loaded rows and quarantined rows."""
    files = lines.select("file_name").distinct()
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if("loaded").alias("loaded_rows"),
        F.count_if(~F.col("loaded")).alias("quarantined_rows"),
    )
    out = files.join(counts, "file_name", "left")
    return out.select("file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("data_lines", "loaded_rows", "quarantined_rows")])
