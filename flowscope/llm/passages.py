"""Remove passages that an earlier document already has: super-k-mers of words,
counted exactly in buckets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.tables import store
from flowscope.llm.texts import flat, hashes, mix, range_hashes, ranges, release, rolling, settled_heads, slices, sliding_min, word_bounds, word_codes
from flowscope.session import work_dir

#: Words of a minimiser.
MINIMISER = 3
#: Buckets for each shuffle partition of the session.
BUCKETS_PER_PARTITION = 8

PACKED = "bucket int, strings binary, docs binary, starts binary, windows binary, digests binary"
SPANS = "doc_id long, start int, length int, digest long"


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove from each text the words that lie in a run of ``window`` words
    which also starts in a document with a smaller doc_id: (doc_id, n_words,
    n_removed, kept), where kept joins the other words by one blank.

    Words are separated by blanks and tabs to carriage returns. Runs are
    judged on the input, not on what is left. A null or empty text, and one of
    fewer words than a window, loses nothing. Rows without a doc_id are
    ignored; of rows that repeat a doc_id none counts as earlier than the
    others, and each loses only its own repeated runs. Other columns are
    ignored.

    Consecutive windows that share their minimiser, the least hash of a few
    consecutive words, travel as one string to the minimiser's bucket. Equal
    windows have equal minimisers, so each bucket can sort its windows and
    find the smallest document of each. A string that repeats within a batch
    of texts is settled there: only its first document sends it on."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_PER_PARTITION
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    packed = texts.mapInArrow(lambda batches: _super_strings(batches, window, buckets), PACKED)
    spans = packed.groupBy("bucket").applyInArrow(lambda table: _repeated(table, window), SPANS)
    spans = store(spans, work_dir(spark, "repeated-passages"), "spans")
    spans = spans.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("start", "length", "digest")).alias("spans"))
    joined = texts.join(spans, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept string")


def _super_strings(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(3)
    for batch in slices(batches):
        batch = batch.take(np.argsort(batch.column("doc_id").to_numpy(), kind="stable"))
        names = batch.column("doc_id").to_numpy()
        data, bounds = flat(batch.column("text"))
        starts, ends, first = word_bounds(data, bounds)
        count = len(starts) - window + 1
        if count < 1:
            continue
        codes, distinct = word_codes(data, starts, ends)
        least = sliding_min(rolling(mix(hashes(distinct))[codes], MINIMISER), window - MINIMISER + 1)
        doc = np.repeat(np.arange(len(names)), np.diff(first))
        whole = doc[:count] == doc[window - 1 :]
        new = np.ones(count, bool)
        new[1:] = (least[1:] != least[:-1]) | (doc[1:count] != doc[: count - 1]) | ~whole[:-1]
        begin = np.flatnonzero(new & whole)
        if not len(begin):
            continue
        run = np.diff(np.append(np.flatnonzero(new | ~whole), count))[(new & whole)[new | ~whole]]
        raw = data.tobytes()
        strings = [raw[a:b] for a, b in zip(starts[begin].tolist(), ends[begin + run + window - 2].tolist())]
        # the first document of each string sends it; later ones have all its words removed
        seen: dict[bytes, int] = {}
        sender = np.fromiter((seen.setdefault(s, i) for i, s in enumerate(strings)), np.int64, len(strings))
        own = names[doc[begin]]
        settled = own > own[sender]
        heads = settled_heads(settled, begin, run)
        own, begin, settled, run = own[heads], begin[heads], settled[heads], np.add.reduceat(run, heads)
        first_byte = starts[begin[settled]]
        digest = np.zeros(len(begin), np.int64)
        digest[settled] = range_hashes(data, first_byte, ends[(begin + run)[settled] + window - 2] - first_byte)
        at = begin - first[doc[begin]]
        bucket = np.where(settled, mix(own.astype(np.uint64)), mix(least[begin])) % np.uint64(buckets)
        chosen = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[chosen], prepend=buckets))
        rows = []
        for part in np.split(chosen, edges[1:]):
            sent = part[~settled[part]]
            text = packer.compress(b"\n".join([strings[i] for i in heads[sent].tolist()]))
            # settled runs carry their words as a negative number
            size = np.where(settled[part], -(run[part] + window - 1), run[part])
            rows.append((int(bucket[part[0]]), text, *(packer.compress(x.tobytes()) for x in (own[part], at[part], size, digest[part[settled[part]]]))))
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 5])], names=[x.split()[0] for x in PACKED.split(", ")])


def _repeated(table: pa.Table, window: int) -> pa.Table:
    """The words to remove because of the windows of one bucket."""
    release()
    read = zstandard.ZstdDecompressor().decompress
    own, at, run, digest = (np.concatenate([np.frombuffer(read(x.as_py()), np.int64) for x in table[name]]) for name in ("docs", "starts", "windows", "digests"))
    done = run < 0
    found = [(own[done], at[done], -run[done], digest)]
    own, at, run = own[~done], at[~done], run[~done]
    if len(own):
        data = np.frombuffer(b"\n".join(read(x.as_py()) for x in table["strings"] if x.as_py()), np.uint8)
        starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
        codes, _ = word_codes(data, starts, ends)
        words = run + window - 1
        position = ranges(np.cumsum(words) - words, run)
        string = np.repeat(np.arange(len(run)), run)
        key = rolling(mix(codes.astype(np.uint64) + np.uint64(1)), window)[position]
        order = np.lexsort((own[string], key))
        same = np.zeros(len(order), bool)
        same[1:] = key[order][1:] == key[order][:-1]
        for i in range(window):  # equal hashes count only if all words are equal
            word = codes[position[order] + i]
            same[1:] &= word[1:] == word[:-1]
        head = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
        hit = np.zeros(len(order), bool)
        hit[order] = own[string[order]] > own[string[order[head]]]
        # neighbouring windows of a string become one span
        begin = hit.copy()
        begin[1:] &= ~(hit[:-1] & (string[1:] == string[:-1]))
        end = hit.copy()
        end[:-1] &= ~(hit[1:] & (string[1:] == string[:-1]))
        a, b = np.flatnonzero(begin), np.flatnonzero(end)
        offset = (np.cumsum(run) - run)[string[a]]
        first_byte = starts[position[a]]
        digest = range_hashes(data, first_byte, ends[position[b] + window - 1] - first_byte)
        found.append((own[string[a]], at[string[a]] + a - offset, b - a + window, digest))
    own, at, size, digest = (np.concatenate(x) for x in zip(*found))
    return pa.table({"doc_id": pa.array(own), "start": pa.array(at.astype(np.int32)), "length": pa.array(size.astype(np.int32)), "digest": pa.array(digest)})


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of the texts."""
    for batch in slices(batches):
        data, bounds = flat(batch.column("text"))
        starts, ends, first = word_bounds(data, bounds)
        spans = batch.column("spans")
        doc = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
        start, size, digest = (spans.flatten().field(name).to_numpy().astype(np.int64) for name in ("start", "length", "digest"))
        # another text with the same doc_id can have other words there
        own = first[doc] + start + size <= first[doc + 1]
        doc, start, size, digest = doc[own], start[own], size[own], digest[own]
        first_byte = starts[first[doc] + start]
        own = range_hashes(data, first_byte, ends[first[doc] + start + size - 1] - first_byte) == digest
        doc, start, size = doc[own], start[own], size[own]
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, first[doc] + start, 1)
        np.add.at(change, first[doc] + start + size, -1)
        kept = np.cumsum(change)[:-1] == 0
        # each kept word with the separator that follows it, as a blank
        length = np.where(kept, ends - starts + 1, 0)
        body = np.append(data, np.uint8(0x20))[ranges(starts[kept], length[kept])]
        body[np.cumsum(length[kept]) - 1] = 0x20
        until = np.append(0, np.cumsum(length))[first]
        removed = np.append(0, np.cumsum(~kept))[first]
        raw = body.tobytes()
        texts = [raw[a : max(a, b - 1)].decode() for a, b in zip(until[:-1].tolist(), until[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(np.diff(removed)), pa.array(texts, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept"],
        )
