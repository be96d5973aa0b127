"""Mix sources to target weights: capped water-filling over the sources, then
seeded whole and fractional repetitions of their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.tables import store
from flowscope.llm.texts import WORD_PATTERN
from flowscope.session import work_dir

#: Buckets of the seeded order of documents. Only one bucket of each source is
#: ever sorted document by document.
ORDER_BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float = 1.0, max_epochs: float = 3.0) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has one row per source (source, source_size). Sources in the
    order of their code points, null last, get ``weights`` in turn. Together
    they are to give ``share`` of all words. A source gives at most
    ``max_epochs`` times its size; what it cannot give is shared among the
    others by weight, until no source is above its limit.

    The end of that repetition is the water level at which min(limit, level *
    weight) adds up to the total. In the order of limit / weight, the sources
    below the level come first, so running sums find it in one pass: it is the highest level that some
    source can still supply."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turns = F.array(*(F.lit(float(w)) for w in weights))
    by_level = Window.orderBy("_at", F.col("source").asc_nulls_last())
    before, everything = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_w").over(after)
    return (
        sizes.withColumn("_w", F.get(turns, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_at", F.col("_limit") / F.col("_w"))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_at"), F.col("_level"))).over(everything))
        .select("source", "source_size", F.least("_limit", F.col("_level") * F.col("_w")).alias("target"))
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, max_epochs: float = 3.0, seed: int = 17
) -> DataFrame:
    """How many words the mix takes from each document: (doc_id, source, size,
    source_size, target, taken).

    Size counts the words of the whole text; a null or empty text has none
    and gives none. Each source's target, rounded to whole words, is reached
    exactly: every document is taken as often as the target holds the whole
    source, and the documents that come first in a seeded order are taken
    once more. The last of those may give only its first words. Reruns take
    the same words. Rows with a null or repeated doc_id count as documents of
    their own; other columns of ``docs`` are ignored."""
    folder = work_dir(docs.sparkSession, "mix-sources")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), "doc_id")
    sized = store(docs.select("doc_id", "source", size.alias("size"), draw.alias("_draw")), folder, "sizes")
    sized = sized.withColumn("_bucket", F.pmod("_draw", F.lit(ORDER_BUCKETS)))
    buckets = store(sized.groupBy("source", "_bucket").agg(F.sum("size").alias("_size")), folder, "buckets")
    targets = source_targets(buckets.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, share, max_epochs)
    goal = F.round("target").cast("long")
    targets = targets.withColumn("_rounds", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0))
    targets = targets.withColumn("_rest", goal - F.col("_rounds") * F.col("source_size"))
    # the bucket in which the extra round ends, and the words before it
    sums = buckets.withColumn("_before", F.sum("_size").over(Window.partitionBy("source").orderBy("_bucket")) - F.col("_size"))
    sums = sums.select(F.col("source").alias("_s"), "_bucket", "_size", "_before")
    cut = (F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_size"))
    cuts = targets.join(sums, F.col("source").eqNullSafe(F.col("_s")) & cut, "left").select(
        F.col("source").alias("_s"), "source_size", "target", "_rounds", "_rest", F.col("_bucket").alias("_cut"), "_before"
    )
    joined = sized.join(store(cuts, folder, "targets"), F.col("source").eqNullSafe(F.col("_s")))
    order = Window.partitionBy("source").orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ends = joined.where("_bucket = _cut").withColumn("_before", F.col("_before") + F.coalesce(F.sum("size").over(order), F.lit(0)))
    ends = ends.withColumn("_more", F.greatest(F.lit(0), F.least("size", F.col("_rest") - F.col("_before"))))
    rest = joined.where("_cut is null or _bucket != _cut").withColumn("_more", F.when(F.col("_bucket") < F.col("_cut"), F.col("size")).otherwise(0))
    taken = (F.col("_rounds") * F.col("size") + F.col("_more")).cast("long")
    return rest.union(ends).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def take_words(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as ``taken``
    (doc_id, size, taken) says, the last time cut to its first words where
    that is needed. Keeps the columns of ``docs``. doc_id must be unique."""
    split = F.split("text", "[\\x20\\x09-\\x0D]+")
    words = F.array_join(F.slice(F.filter(split, lambda w: w != ""), 1, F.col("_words").cast("int")), " ")
    parts = taken.where("taken > 0").select(
        F.col("doc_id").alias("_id"),
        F.explode(F.expr("transform(sequence(0L, cast(ceil(taken / size) as bigint) - 1), i -> least(size, taken - i * size))")).alias("_words"),
        F.col("size").alias("_size"),
    )
    text = F.when(F.col("_words") < F.col("_size"), words).otherwise(F.col("text"))
    return docs.join(parts, F.col("doc_id") == F.col("_id")).withColumn("text", text).select(*docs.columns)
