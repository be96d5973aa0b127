"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all that the stage before
it kept, and returns a table. All but the last keep the columns of documents;
``data_dir`` holds the tables that a stage needs beside them."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm import exact_dedup, jaccard_join, mixing, packing, toxicity
from flowscope.llm.tables import documents, store
from flowscope.session import temporary_work, work_dir
from flowscope.sources.tables import read_table

#: Texts that score as high as this are left out.
TOXIC = 0.5


#: Bytes of text in a tile of near copies. Five-word shingles make large blocks.
TILE = 12 << 20
#: Marks the column that numbers the rows, whatever its name.
NUMBER = {"flowscope": "row number"}


def _numbered(docs: DataFrame, write: bool = True) -> tuple[DataFrame, str]:
    """``docs`` with a column that numbers its rows, and that column's name.
    doc_id can be missing or repeated. The numbers are written, so that they
    stay as they are however often the rows are read; later stages keep them.
    Where the caller writes the rows itself, ``write`` saves a copy."""
    for field in docs.schema:
        if field.metadata == NUMBER:
            return docs, field.name
    name = "row_number"
    while name in map(str.lower, docs.columns):
        name = f"_{name}"
    numbered = docs.withColumn(name, F.monotonically_increasing_id().alias(name, metadata=NUMBER))
    return store(numbered, work_dir(docs.sparkSession, "numbered-rows"), "rows") if write else numbered, name


def _keep_rows(docs: DataFrame, number: str, leave_out: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Leave out the rows whose numbers ``leave_out`` returns as doc_id. Only
    those numbers stay on disk."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "left-out")
    with temporary_work(spark):
        rows = docs.select(F.col(number).alias("doc_id"), "text")
        gone = store(leave_out(rows).select(F.col("doc_id").alias(f"{number}_gone")), folder, "rows")
    return docs.join(gone, F.col(number) == F.col(f"{number}_gone"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that score as toxic. Scoring writes all rows, and
    with them their numbers."""
    docs, _ = _numbered(docs, write=False)
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"), TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts."""
    return _keep_rows(*_numbered(docs), lambda rows: exact_dedup.deduplicate(rows).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group that shares most five-word shingles."""
    return _keep_rows(*_numbered(docs), lambda rows: jaccard_join.link_similar(rows, words=5, percent=80, tile=TILE).where("doc_id != component_id"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and cut documents so that the sources reach their weights. Rows
    are no longer unique then, so their numbers end here."""
    docs, number = _numbered(docs)
    columns = [name for name in docs.columns if name != number]
    # the operator sees no other column than its own, so names can't clash
    rows = docs.select(F.col(number).alias("doc_id"), "text", "source", F.struct(*(F.col(f"`{name}`") for name in columns)).alias("row"))
    mixed = mixing.take_words(rows, mixing.mix_sources(rows))
    return mixed.select(*(F.col("text") if name == "text" else F.col(f"row.`{name}`") for name in columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the mixed corpus and pack it into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``. Each stage's result
    is written before the next one reads it."""
    docs, folder = documents(spark, data_dir), work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        with temporary_work(spark):
            docs = store(stage(spark, docs, data_dir), folder, f"stage-{number}")
    return docs
