"""Operators over delivered text lines (one row per physical line, with the
file name and 1-based line number): cleaning, header handling, field
splitting and typed projection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions import clean_line, csv_fields, field_value, raw_csv_fields, strip_trailing_cr, trim_blanks, trim_spaces_tabs


def is_csv_file(file_col: str = "file_name") -> Column:
    """Comma files end in '.csv' (optionally followed by '.gz'); others are tab files."""
    return F.col(file_col).rlike("\\.csv(\\.gz)?$")


def delimiter_of(file_col: str = "file_name") -> Column:
    return F.when(is_csv_file(file_col), F.lit(",")).otherwise(F.lit("\t"))


def plain_split(line: Column, file_col: str = "file_name") -> Column:
    """Split on the file's delimiter with no quoting (for header lines)."""
    return F.when(is_csv_file(file_col), F.split(line, ",", -1)).otherwise(F.split(line, "\t", -1))


def quoted_split(line: Column, file_col: str = "file_name") -> Column:
    """Split a data line: double-quote aware for comma files, tabs otherwise."""
    return F.when(is_csv_file(file_col), csv_fields(line)).otherwise(F.split(line, "\t", -1))


def clean_lines(lines: DataFrame, col: str = "line", out: str = "cleaned") -> DataFrame:
    """Delete carriage returns, trim, and turn white-space runs into one tab."""
    return lines.select("file_name", "line_no", clean_line(col).alias(out))


def cleaning_preview(lines: DataFrame, n: int = 5, col: str = "line") -> DataFrame:
    """The first ``n`` lines of each file, before and after cleaning."""
    head = lines.filter(F.col("line_no").between(1, n))
    return head.select("file_name", "line_no", F.col(col).alias("before"), clean_line(col).alias("after"))


def headers(lines: DataFrame) -> DataFrame:
    """Line 1 of each file without a trailing carriage return."""
    return lines.filter(F.col("line_no") == 1).select("file_name", strip_trailing_cr("line").alias("header"))


def header_fields(lines: DataFrame) -> DataFrame:
    """One row per file and header field: 1-based position and the raw field."""
    h = headers(lines)
    return h.select("file_name", F.posexplode(plain_split(F.col("header"))).alias("_pos", "raw_name")).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("position"), "raw_name"
    )


def snake_name(c: Column) -> Column:
    """Lower-case, every run of characters other than a-z and 0-9 as one '_',
    no leading or trailing '_'."""
    s = F.regexp_replace(F.lower(c), "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def normalize_headers(lines: DataFrame) -> DataFrame:
    """Per file and header position: raw name, trimmed name, and a unique
    snake_case name; a repeated name gets '_2', '_3', ... in position order.

    The de-duplicating window is partitioned by (file, name), so it only ever
    sees the few header fields that share a name."""
    fields = header_fields(lines)
    named = fields.withColumn("clean_name", trim_blanks("raw_name")).withColumn("_base", snake_name(F.col("clean_name")))
    w = Window.partitionBy("file_name", "_base").orderBy("position")
    seq = F.row_number().over(w)
    unique = F.when(seq == 1, F.col("_base")).otherwise(F.concat(F.col("_base"), F.lit("_"), seq.cast("string")))
    return named.withColumn("unique_name", unique).select("file_name", "position", "raw_name", "clean_name", "unique_name")


def find_columns(lines: DataFrame, text: str = "destination") -> DataFrame:
    """Header fields whose name contains ``text`` ignoring case: file, 1-based
    position and the field name trimmed of white space."""
    fields = header_fields(lines)
    hit = F.lower(F.col("raw_name")).contains(text.lower())
    return fields.filter(hit).select("file_name", "position", trim_blanks("raw_name").alias("name"))


def lines_without_port_zero(lines: DataFrame) -> DataFrame:
    """Data lines (not line 1) except those whose first field is the port 0:
    optional spaces or tabs, '0', then the file's delimiter."""
    data = lines.filter(F.col("line_no") != 1)
    zero = F.when(is_csv_file(), F.col("line").rlike("^[ \\t]*0,")).otherwise(F.col("line").rlike("^[ \\t]*0\\t"))
    return data.filter(~zero).select("file_name", "line_no", "line")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than line 1, blank lines, and repeats of the header (both
    compared without a trailing carriage return and trimmed of spaces and
    tabs). Adds ``text``: the line so normalised.

    The header of each file is attached by a join on the file name; the
    header table has one row per file."""
    h = headers(lines).select("file_name", trim_spaces_tabs("header").alias("_header"))
    body = lines.filter(F.col("line_no") != 1).withColumn("text", trim_spaces_tabs(strip_trailing_cr("line")))
    body = body.join(h, "file_name", "left")
    keep = (F.col("text") != "") & (F.col("_header").isNull() | (F.col("text") != F.col("_header")))
    return body.filter(keep).drop("_header")


def convert_csv_to_tsv(lines: DataFrame) -> DataFrame:
    """Comma files as tab-separated text: a trailing carriage return is dropped,
    fields are split outside double quotes and unquoted, blanks are kept, and
    the fields are joined with one tab each. A blank line stays empty."""
    csv = lines.filter(F.col("file_name").endswith(".csv"))
    body = strip_trailing_cr("line")
    return csv.select("file_name", "line_no", F.array_join(csv_fields(body), "\t").alias("tsv_line"))


_WHOLE_NUMBER = "^[+-]?[0-9]+$"


def whole_number(c: Column) -> Column:
    """A long from integer text (optional sign, digits); NULL otherwise,
    including values outside the long range."""
    return F.when(c.rlike(_WHOLE_NUMBER), c.try_cast("long"))


def select_typed(lines: DataFrame) -> DataFrame:
    """Label, destination port and flow duration of every data line, typed.

    Fields 1 and 2 become longs (NULL unless whole numbers); the label is the
    last field, NULL when empty."""
    body = data_lines(lines)
    fields = body.select("file_name", "line_no", F.transform(quoted_split(F.col("text")), trim_blanks).alias("_f"))
    label = F.try_element_at("_f", F.lit(-1))
    return fields.select(
        "file_name",
        "line_no",
        F.when(label != "", label).alias("label"),
        whole_number(F.try_element_at("_f", F.lit(1))).alias("destination_port"),
        whole_number(F.try_element_at("_f", F.lit(2))).alias("flow_duration"),
    )


def header_positions(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Per file, where the named columns are: one row with the number of header
    fields (``_width``) and the 1-based position of each column, 0 when the file
    lacks it. ``columns`` maps output names to header names, which are compared
    without surrounding white space; of equal names the first counts."""
    head = lines.filter(F.col("line_no") == 1)
    names = F.transform(_raw_fields(), lambda f: F.coalesce(field_value(f, is_csv_file()), F.lit("")))
    head = head.select(F.col("file_name").alias("_file"), names.alias("_names"))
    return head.select("_file", F.size("_names").alias("_width"), *(F.array_position("_names", F.lit(name)).alias(f"_{out}") for out, name in columns.items()))


def named_columns(lines: DataFrame, positions: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """The values of the named columns on every line but the header, as text,
    whatever their order in each file. ``positions`` comes from
    ``header_positions``; a missing or empty value is NULL."""
    body = lines.filter(F.col("line_no") != 1).join(positions, F.col("file_name") == F.col("_file"))
    body = body.select("file_name", "line_no", _raw_fields().alias("_f"), *(f"_{out}" for out in columns))
    value = lambda out: field_value(F.get("_f", F.col(f"_{out}").cast("int") - 1), is_csv_file())
    return body.select("file_name", "line_no", *(value(out).alias(out) for out in columns))


def _raw_fields() -> Column:
    return F.when(is_csv_file(), raw_csv_fields("line")).otherwise(F.split("line", "\t", -1))
