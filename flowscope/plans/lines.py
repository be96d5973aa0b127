"""Jobs over the delivered text lines: cleaning, header handling, typed
projection, CSV-to-TSV conversion, ingest with quarantine, and the check of
the delivery manifest."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import strip_trailing_cr
from flowscope.operators import ingest, lines as L
from flowscope.plans.common import lines, materialise, out, output_dir
from flowscope.session import cut_lineage
from flowscope.sources import sinks, tables
from flowscope.sources.delimited import read_text_lines


def clean_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned text of every delivered line; written as text files."""
    base = output_dir(spark, "clean_lines", out_dir)
    cleaned = materialise(L.clean_lines(lines(spark, data_dir)), out(base, "cleaned_table"))
    sinks.write_lines(cleaned.orderBy("file_name", "line_no"), out(base, "cleaned"), col="cleaned")
    return cleaned


def cleaning_preview(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First five lines of each file before and after cleaning; both written."""
    base = output_dir(spark, "cleaning_preview", out_dir)
    preview = L.cleaning_preview(lines(spark, data_dir))
    ordered = preview.orderBy("file_name", "line_no")
    sinks.write_lines(ordered, out(base, "sample_before"), single_file=True, col="before")
    sinks.write_lines(ordered, out(base, "sample_after"), single_file=True, col="after")
    return preview


def lines_without_port_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines whose first field is not the port 0."""
    return L.lines_without_port_zero(lines(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, trimmed and unique snake_case names of every file's header."""
    return L.normalize_headers(lines(spark, data_dir))


def find_columns(spark: SparkSession, data_dir: str, text: str = "destination") -> DataFrame:
    """Header fields whose name contains ``text``, ignoring case."""
    return L.find_columns(lines(spark, data_dir), text)


def select_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, destination port and flow duration of every data line, typed."""
    return L.select_typed(lines(spark, data_dir))


def convert_csv_to_tsv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comma files converted to tab-separated text; written per file."""
    base = output_dir(spark, "convert_csv_to_tsv", out_dir)
    converted = materialise(L.convert_csv_to_tsv(lines(spark, data_dir)), out(base, "converted_table"))
    target = converted.withColumn("tsv_file", F.regexp_replace("file_name", "\\.csv$", ".tsv"))
    (
        target.repartition("tsv_file")
        .sortWithinPartitions("tsv_file", "line_no")
        .select("tsv_file", F.col("tsv_line").alias("value"))
        .write.mode("overwrite")
        .partitionBy("tsv_file")
        .text(out(base, "tsv"))
    )
    return converted


def ingest_lines(raw: DataFrame, loaded_path: str, quarantine_path: str) -> DataFrame:
    """Parse delivered lines, write loaded rows (typed, with file name and line
    number) and quarantined lines (with a reason), and return per-file counts.

    The parse result is persisted so that both writes and the summary read
    it once; a lost executor only recomputes its own partitions."""
    parsed = ingest.parse_flow_lines(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_table(ingest.loaded_rows(parsed), loaded_path)
        sinks.write_table(ingest.quarantined_rows(parsed), quarantine_path)
        summary = ingest.load_summary(raw, parsed)
        summary = cut_lineage(summary)
    finally:
        parsed.unpersist()
    return summary


def ingest_flow_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered CSV and TSV files into the typed flow table; per file
    data lines, loaded rows and quarantined rows."""
    base = output_dir(spark, "ingest_flow_files", out_dir)
    raw = lines(spark, data_dir)
    return ingest_lines(raw, out(base, "flows"), out(base, "quarantine"))


def validate_capture_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared row and column counts of every delivered file against what the
    file holds (lines for delivered text, rows for the typed table)."""
    manifest = tables.capture_files(spark, data_dir).distinct()
    raw = lines(spark, data_dir)
    line_rows = L.data_lines(raw).groupBy("file_name").agg(F.count(F.lit(1)).alias("_line_rows"))
    line_cols = raw.filter(F.col("line_no") == 1).select(
        "file_name", F.size(L.plain_split(strip_trailing_cr("line"))).cast("int").alias("_cols")
    )
    line_files = raw.select("file_name").distinct().withColumn("_in_lines", F.lit(True))
    rec_rows = (
        tables.flow_records(spark, data_dir)
        .groupBy(F.col("capture_file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("_rec_rows"))
    )
    joined = (
        manifest.select("file_name", "declared_rows", "declared_columns")
        .join(line_files, "file_name", "left")
        .join(line_rows, "file_name", "left")
        .join(line_cols, "file_name", "left")
        .join(rec_rows, "file_name", "left")
    )
    actual_rows = (
        F.when(F.col("_in_lines"), F.coalesce(F.col("_line_rows"), F.lit(0)))
        .otherwise(F.coalesce(F.col("_rec_rows"), F.lit(0)))
        .cast("long")
    )
    actual_cols = F.when(F.col("_in_lines"), F.col("_cols"))
    result = joined.select(
        "file_name",
        F.col("declared_rows").cast("long"),
        actual_rows.alias("actual_rows"),
        F.col("declared_columns").cast("int"),
        actual_cols.cast("int").alias("actual_columns"),
    )
    return result.withColumn(
        "rows_match", F.coalesce(F.col("declared_rows") == F.col("actual_rows"), F.lit(False))
    ).withColumn(
        "columns_match", F.when(F.col("actual_columns").isNotNull(), F.col("declared_columns") == F.col("actual_columns"))
    )


def ingest_compressed_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Read gzip-compressed delivered files directly (decompression is chosen by
    the '.gz' extension) and parse them like plain files: per file, loaded and
    quarantined rows. Loaded rows are written as a typed table.

    File names are reported relative to ``path`` and without '.gz'."""
    base = output_dir(spark, "ingest_compressed_files", out_dir)
    raw = read_text_lines(spark, path, root=path, strip_suffix=".gz")
    summary = ingest_lines(raw, out(base, "flows"), out(base, "quarantine"))
    return summary.select("file_name", "loaded_rows", "quarantined_rows")


# -- reference SQL (DuckDB) ------------------------------------------------------

_WS = "[ \\t\\n\\x0B\\f\\r]"
_CLEAN = (
    f"regexp_replace(regexp_replace(regexp_replace(line, '\\r', '', 'g'), '^{_WS}+|{_WS}+$', '', 'g'), "
    f"'{_WS}{{2,}}', chr(9), 'g')"
)
_SEP = "CASE WHEN file_name LIKE '%.csv' THEN ',' ELSE chr(9) END"
_HEADER_FIELDS = f"""
SELECT file_name, CAST(i AS INTEGER) AS position, f[i] AS raw_name
FROM (SELECT file_name, string_split(regexp_replace(line, '\\r$', ''), {_SEP}) AS f FROM flow_lines WHERE line_no = 1),
     LATERAL (SELECT unnest(generate_series(1, len(f))) AS i)
"""

CLEAN_LINES_SQL = f"SELECT file_name, line_no, {_CLEAN} AS cleaned FROM flow_lines"

CLEANING_PREVIEW_SQL = f"""
SELECT file_name, line_no, line AS before, {_CLEAN} AS after FROM flow_lines WHERE line_no BETWEEN 1 AND 5
"""

LINES_WITHOUT_PORT_ZERO_SQL = f"""
SELECT file_name, line_no, line FROM flow_lines
WHERE line_no <> 1 AND NOT regexp_matches(line, '^[ \\t]*0' || {_SEP})
"""

NORMALIZE_HEADERS_SQL = f"""
SELECT file_name, position, raw_name, clean_name,
       CASE WHEN seq = 1 THEN base ELSE base || '_' || CAST(seq AS VARCHAR) END AS unique_name
FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, base ORDER BY position) AS seq
  FROM (
    SELECT *, regexp_replace(regexp_replace(lower(clean_name), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS base
    FROM (SELECT *, regexp_replace(raw_name, '^{_WS}+|{_WS}+$', '', 'g') AS clean_name FROM ({_HEADER_FIELDS}))
  )
)
"""

FIND_COLUMNS_SQL = f"""
SELECT file_name, position, regexp_replace(raw_name, '^{_WS}+|{_WS}+$', '', 'g') AS name
FROM ({_HEADER_FIELDS}) WHERE contains(lower(raw_name), 'destination')
"""

VALIDATE_CAPTURE_MANIFEST_SQL = f"""
WITH m AS (SELECT DISTINCT file_name, declared_rows, declared_columns FROM capture_files),
     h AS (SELECT file_name, trim(regexp_replace(line, '\\r$', ''), ' ' || chr(9)) AS header,
                  CAST(len(string_split(regexp_replace(line, '\\r$', ''), {_SEP})) AS INTEGER) AS cols
           FROM flow_lines WHERE line_no = 1),
     l AS (SELECT f.file_name,
                  count_if(f.line_no <> 1 AND trim(regexp_replace(f.line, '\\r$', ''), ' ' || chr(9)) <> ''
                           AND trim(regexp_replace(f.line, '\\r$', ''), ' ' || chr(9)) IS DISTINCT FROM h.header) AS n
           FROM flow_lines f LEFT JOIN h USING (file_name) GROUP BY f.file_name),
     r AS (SELECT capture_file AS file_name, count(*) AS n FROM flow_records GROUP BY 1)
SELECT m.file_name, CAST(m.declared_rows AS BIGINT) AS declared_rows,
       CAST(CASE WHEN l.file_name IS NOT NULL THEN l.n ELSE coalesce(r.n, 0) END AS BIGINT) AS actual_rows,
       CAST(m.declared_columns AS INTEGER) AS declared_columns,
       CASE WHEN l.file_name IS NOT NULL THEN h.cols END AS actual_columns,
       coalesce(m.declared_rows = CASE WHEN l.file_name IS NOT NULL THEN l.n ELSE coalesce(r.n, 0) END, false) AS rows_match,
       CASE WHEN l.file_name IS NOT NULL THEN m.declared_columns = h.cols END AS columns_match
FROM m LEFT JOIN l USING (file_name) LEFT JOIN h USING (file_name) LEFT JOIN r USING (file_name)
"""
