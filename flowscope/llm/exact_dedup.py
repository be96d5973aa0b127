"""Exact deduplication as a stream over disk-backed state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.tables import store
from flowscope.session import join_path, work_dir

#: State on disk. Without space set aside in advance, which would exceed the
#: state itself when it is spread over many partitions.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate(docs: DataFrame, files_per_batch: int = 1000) -> DataFrame:
    """Find equal texts and say which row of each group stays: (doc_id,
    keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    Texts are equal when they are identical; null counts as empty. The row
    with the largest doc_id stays. Rows without a doc_id lose against any
    other and stay only among themselves, with a null keep_id; rows that
    repeat both text and doc_id are reported alike. Other columns are ignored.

    A stream reads the digests. Its state, kept on disk by RocksDB and never
    expired, holds for each digest the number of rows, the largest doc_id and
    the file where that row's text lies. Wherever a digest was seen again, the
    full texts are compared as well, and a difference stops the job."""
    spark = docs.sparkSession
    folder = work_dir(spark, "exact-dedup")
    text = F.coalesce("text", F.lit(""))
    digests = store(
        docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.input_file_name().alias("locator")), folder, "digests"
    )
    seen = (
        spark.readStream.schema(digests.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(join_path(folder, "digests"))
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "locator")).alias("best"))
    )
    updates = join_path(folder, "updates")

    def write(batch: DataFrame, number: int) -> None:
        # a batch that runs again after a failure replaces what it wrote before
        batch.write.mode("overwrite").parquet(join_path(updates, f"batch={number}"))

    before = {key: spark.conf.get(key, None) for key in STATE}
    for key, value in STATE.items():
        spark.conf.set(key, value)
    try:
        query = (
            seen.writeStream.outputMode("update")
            .option("checkpointLocation", join_path(folder, "state"))
            .trigger(availableNow=True)
            .foreachBatch(write)
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    schema = "digest binary, group_size long, best struct<doc_id: long, locator: string>, batch long"
    # a digest's last update holds its whole group
    groups = spark.read.schema(schema).parquet(updates).groupBy("digest").agg(
        F.max("group_size").alias("group_size"), F.max("best.doc_id").alias("keep_id")
    )
    groups = store(groups, folder, "groups")
    repeated = groups.where("group_size > 1").select("digest")
    texts = docs.select(F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text")).join(repeated, "digest")
    differing = texts.groupBy("digest", "text").count().groupBy("digest").count().where("count > 1").head(1)
    if differing:
        raise ValueError(f"different texts share the SHA-256 digest {differing[0].digest.hex()}")
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
