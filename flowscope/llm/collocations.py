"""Phrases whose words occur together more often than apart, mined with an
FM-index over word ids for each shard of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.tables import store
from flowscope.llm.texts import LOWER, flat, hashes, mix, ranges, release, slices, word_bounds, word_codes
from flowscope.session import work_dir

#: Bytes of text in a shard.
SHARD = 8 << 20
#: Bits of the filter that tells shards which phrases can be frequent. Its size
#: is fixed: more phrases make it less sharp, never wrong.
FILTER_BITS = 1 << 26
#: Lower case, with every mark that ends a piece of text as a line feed.
FOLD = LOWER.copy()
FOLD[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A


def mine_phrases(
    docs: DataFrame,
    longest: int = 4,
    least: int = 30,
    scale: int = 2_000_000,
    cover: int = 80,
    top: int = 2000,
    shard: int = SHARD,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n,
    score), for whole texts of ``docs`` (text, lang).

    Letters A to Z count in lower case. Phrases have 2 to ``longest`` words,
    occur at least ``least`` times and never reach across the marks .,;:!? or
    a line break. a counts the phrase, n all words of the language. Of all
    cuts of the phrase into two parts, counted l and r, the one with the
    lowest score, ``scale`` * a / (l + r) rounded down, decides; the first of
    equal ones. A phrase inside a longer one that occurs at least ``cover``
    percent as often is left out. Equal scores go to the more frequent phrase,
    then to the first by its UTF-8 bytes.

    A null language counts as "und"; a null or empty text has no words. Every
    row counts, repeated ones too. Other columns are ignored.

    1. Hashes of all words and word pairs are counted over the corpus. They
       only rule out pairs that are too rare, through a filter of fixed size.
    2. Each shard indexes the runs of text that are left and lists their
       phrases. Those of three words and more go through the filter likewise.
    3. Each shard spells the phrases that are left, with their counts, and the
       counts of all shards are summed."""
    spark = docs.sparkSession
    folder = work_dir(spark, "phrases")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    table = np.zeros(filter_bits >> 6, np.int64)
    for hashed in (_hashed_words, _hashed_phrases):
        # the second round looks only where the first leaves something
        known = spark.sparkContext.broadcast(table.view(np.uint64))
        keys = texts.mapInArrow(partial(hashed, known=known, buckets=buckets, longest=longest, shard=shard), "bucket int, keys binary, counts binary")
        slots = keys.groupBy("bucket").applyInArrow(lambda table: _frequent(table, least, filter_bits), "slot long")
        words = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
        table = table.copy()
        table[words["at"].to_numpy()] |= words["bits"].to_numpy()
    known = spark.sparkContext.broadcast(table.view(np.uint64))
    found = texts.mapInArrow(partial(_phrases, known=known, buckets=buckets, longest=longest, shard=shard), "lang string, phrase string, words int, f long")
    found = found.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("words") == 0))
    found = store(found, folder, "frequent")
    return _ranked(found, folder, scale, cover, top)


def _ranked(found: DataFrame, folder: str, scale: int, cover: int, top: int) -> DataFrame:
    exact = lambda column: F.col(column).cast("decimal(20,0)")
    totals = found.where("words = 0").select("lang", F.col("f").alias("n"))
    # any longer phrase around this one has one with a single further word in
    # it that occurs at least as often, so those tell whether it is covered
    inner = F.expr("array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")
    around = found.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    open_ = found.where("words > 1").join(around, ["lang", "phrase"], "left")
    open_ = open_.where(F.col("around").isNull() | (exact("around") * 100 < exact("f") * cover))
    cuts = open_.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    part = lambda name: found.select("lang", F.col("phrase").alias(f"_{name}"), F.col("f").alias(name))
    cuts = cuts.withColumns({"_l": F.expr("substring_index(phrase, ' ', k)"), "_r": F.expr("substring_index(phrase, ' ', k - words)")})
    cuts = cuts.join(part("l"), ["lang", "_l"]).join(part("r"), ["lang", "_r"])
    score = F.expr(f"cast(a as decimal(20,0)) * {int(scale)} div (cast(l as decimal(20,0)) + r)")
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    worst = store(worst.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), folder, "scored")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = worst.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array, np.ndarray]:
    """The shard's words as numbers, equal for equal words of one language, and
    the piece each is in; then by number its language, word and hash."""
    data, bounds = flat(batch.column("text"))
    data = FOLD[data]
    starts, ends, first = word_bounds(data, bounds)
    codes, distinct = word_codes(data, starts, ends)
    doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
    piece = np.cumsum(data == 0x0A)[starts] + doc
    langs = batch.column("lang").dictionary_encode()
    names = langs.dictionary
    numbers, pairs = pd.factorize(codes * len(names) + langs.indices.to_numpy()[doc])
    word, lang = np.divmod(pairs, max(1, len(names)))
    value = mix(hashes(distinct)[word] + mix(hashes(np.array([x.encode() for x in names.to_pylist()], object)))[lang])
    return numbers, piece, names.take(pa.array(lang)), pa.array(distinct, pa.binary()).cast(pa.string()).take(pa.array(word)), value


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _slots(key: np.ndarray, bucket: np.ndarray | np.uint64, bits: int) -> np.ndarray:
    """The two places in the filter that stand for a hash."""
    whole = (key.astype(np.uint64) << np.uint64(32)) | bucket
    return np.stack([mix(whole), mix(~whole)]) % np.uint64(bits)


def _packed(key: np.ndarray, count: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Hashes with their counts, by bucket."""
    bucket = (key % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((key, bucket))
    bucket, key, count = bucket[order], (key[order] >> np.uint64(32)).astype(np.uint32), count[order].astype(np.uint32)
    edge = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    packed = [pa.array([x[a:b].tobytes() for a, b in zip(edge[:-1], edge[1:])], pa.binary()) for x in (key, count)]
    return pa.RecordBatch.from_arrays([pa.array(bucket[edge[:-1]]), *packed], names=["bucket", "keys", "counts"])


def _hashed_words(batches: Iterator[pa.RecordBatch], known: Broadcast, buckets: int, longest: int, shard: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=shard):
        numbers, piece, _, _, value = _symbols(batch)
        value = value[numbers]
        near = piece[1:] == piece[:-1]
        yield _packed(*np.unique(np.append(value, _pair(value[:-1], value[1:])[near]), return_counts=True), buckets)


def _hashed_phrases(batches: Iterator[pa.RecordBatch], known: Broadcast, buckets: int, longest: int, shard: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=shard):
        numbers, piece, _, _, value = _symbols(batch)
        found = [(key, count) for words, _, key, count in _listed(numbers, piece, value, known.value, buckets, longest) if words > 2]
        if found:
            yield _packed(*map(np.concatenate, zip(*found)), buckets)


def _frequent(table: pa.Table, least: int, bits: int) -> pa.Table:
    """Places in the filter of the hashes that occur often enough."""
    release()
    key, count = (np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table[name]]) for name in ("keys", "counts"))
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    total = np.add.reduceat(count[order].astype(np.int64), first)
    slots = _slots(key[first[total >= least]], np.uint64(table["bucket"][0].as_py()), bits)
    return pa.table({"slot": pa.array(slots.ravel().astype(np.int64))})


class WordIndex:
    """An FM-index over word numbers, in which 0 separates runs of text. Rows
    are sorted by their first ``depth`` words only, which is enough to find
    phrases of that many."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, width = text, 1
        while width < depth:
            key = rank * (rank.max() + 1)
            key[:-width] += rank[width:]
            self.order = np.argsort(key, kind="stable")
            key = key[self.order]
            rank = np.empty(len(text), np.int64)
            rank[self.order] = np.cumsum(np.append(0, key[1:] != key[:-1]))
            width *= 2
        self.before = text[self.order - 1]
        #: the row of the text that starts one word earlier
        self.step = np.empty(len(text), np.int64)
        self.step[np.argsort(self.before, kind="stable")] = np.arange(len(text))

    def extend(self, low: np.ndarray, other: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Put every word that occurs there before each phrase. A phrase is an
        interval of ``size`` rows from ``low`` on, and from ``other`` on in the
        index of the reversed text."""
        rows, parent = ranges(low, size), np.repeat(np.arange(len(size)), size)
        base = int(self.before.max()) + 1
        key, first, count = np.unique(parent * base + self.before[rows], return_index=True, return_counts=True)
        parent, word = np.divmod(key, base)
        smaller = np.cumsum(count) - count - (np.cumsum(size) - size)[parent]
        found = word > 0
        return self.step[rows[first]][found], (other[parent] + smaller)[found], count[found]


def list_phrases(text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The phrases of 2, 3, ... words in ``text``: where each occurs, and how
    often. ``text`` starts and ends with 0. Phrases grow by a word to the left
    and to the right in turn."""
    left, right = WordIndex(text, longest), WordIndex(text[::-1].copy(), longest)
    size = np.bincount(text)
    low = (np.cumsum(size) - size)[1:]
    size = size[1:]
    other = low
    for words in range(2, longest + 1):
        if words % 2 == 0:
            low, other, size = left.extend(low, other, size)
        else:
            other, low, size = right.extend(other, low, size)
        yield left.order[low], size


def _known(key: np.ndarray, table: np.ndarray, buckets: int) -> np.ndarray:
    """Whether the filter has these hashes."""
    slot = _slots(key >> np.uint64(32), key % np.uint64(buckets), len(table) * 64)
    return ((table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)).all(axis=0)


def _listed(
    numbers: np.ndarray, piece: np.ndarray, value: np.ndarray, table: np.ndarray, buckets: int, longest: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The phrases of 2, 3, ... words in which every pair can be frequent: the
    numbers of their words, their hashes and counts."""
    own = value[numbers]
    joined = (piece[1:] == piece[:-1]) & _known(_pair(own[:-1], own[1:]), table, buckets)
    at = np.flatnonzero(np.append(joined, False) | np.append(False, joined))
    if len(at):
        start = ~np.append(False, joined)[at]
        text = np.zeros(len(at) + int(start.sum()) + 1, np.int64)
        text[np.arange(len(at)) + np.cumsum(start)] = numbers[at] + 1
        for words, (place, count) in enumerate(list_phrases(text, longest), 2):
            parts = text[place + np.arange(words)[:, None]] - 1
            yield words, parts, reduce(_pair, value[parts]), count


def _phrases(batches: Iterator[pa.RecordBatch], known: Broadcast, buckets: int, longest: int, shard: int) -> Iterator[pa.RecordBatch]:
    """Counts of each shard's words and phrases that can be frequent, and with
    an empty phrase the number of all words."""

    def rows(lang: pa.Array, phrase: pa.Array, words: int, count: np.ndarray) -> pa.RecordBatch:
        size = pa.array(np.full(len(count), words, np.int32))
        return pa.RecordBatch.from_arrays([lang, phrase, size, pa.array(count.astype(np.int64))], names=["lang", "phrase", "words", "f"])

    for batch in slices(batches, limit=shard):
        numbers, piece, lang, word, value = _symbols(batch)
        if not len(numbers):
            continue
        count = np.bincount(numbers)
        every = pa.table({"lang": lang, "f": count}).group_by("lang").aggregate([("f", "sum")])
        yield rows(every["lang"].combine_chunks(), pa.array([""] * len(every)), 0, every["f_sum"].to_numpy())
        some = np.flatnonzero(_known(value, known.value, buckets))
        yield rows(lang.take(pa.array(some)), word.take(pa.array(some)), 1, count[some])
        for words, parts, key, count in _listed(numbers, piece, value, known.value, buckets, longest):
            some = _known(key, known.value, buckets)
            if some.any():
                parts = [pa.array(x) for x in parts[:, some]]
                yield rows(lang.take(parts[0]), pc.binary_join_element_wise(*(word.take(x) for x in parts), " "), words, count[some])
