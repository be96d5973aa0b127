"""The operators applied to the corpus tables of a data folder. Each query
takes (spark, data_dir) and returns one row per document, vector or match."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm import (
    centroids,
    collocations,
    exact_dedup,
    jaccard_join,
    licenses,
    mixing,
    packing,
    passages,
    substrings,
    token_files,
    toxicity,
    vector_links,
    vector_search,
)
from flowscope.llm.tables import documents
from flowscope.session import work_dir
from flowscope.sources.tables import read_table


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return mixing.mix_sources(documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts, and the one row of each that stays."""
    return exact_dedup.deduplicate(documents(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and give each
    document's place and checksum in them."""
    path = f"{work_dir(spark, 'token-files')}/ids"
    token_files.write_token_files(documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    pieces = packing.pack(documents(spark, data_dir), _tokenizer("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that remain of each document once every passage of 13 words is
    kept only where it comes first."""
    kept = passages.remove_repeated_passages(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word
    shingles."""
    return jaccard_join.link_similar(documents(spark, data_dir), words=3, percent=90)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A quarter of the labels, chosen by a
    checksum of doc_id, is held out to measure the scores by."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = toxicity.score_toxicity(documents(spark, data_dir), read_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label, and the one of each group
    that is kept."""
    return vector_links.link_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that remain of each document once every string of 50 bytes is
    kept only where it comes first."""
    return substrings.remove_repeated_substrings(documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents, with their coverage and place."""
    return licenses.scan_licenses(documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most similar embeddings for each whose vec_id is divisible by 20."""
    return vector_search.search_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, nearest=20)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine_phrases(documents(spark, data_dir))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters, with their distances from the centroids."""
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))
