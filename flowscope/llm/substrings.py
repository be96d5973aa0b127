"""Remove byte strings that an earlier document already has, found in sharded
suffix arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.tables import store
from flowscope.llm.texts import flat, mix, range_hashes, ranges, release, settled_heads, slices, sliding_min
from flowscope.session import work_dir

#: Bytes of an anchor.
ANCHOR = 12
#: Low bits that hold an anchor's position while the least one is sought.
PLACE = np.uint64(30)
#: Buckets for each shuffle partition of the session.
BUCKETS_PER_PARTITION = 8
#: Ends each string of a shard; no UTF-8 text has this byte.
END = 0xFF

PACKED = "bucket int, strings binary, docs binary, starts binary, sizes binary, anchors binary, digests binary"
SPANS = "doc_id long, start long, length long, digest long"


def remove_repeated_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from each text, taken as UTF-8, the bytes that lie in a string of
    ``window`` bytes which also starts in a document with a smaller doc_id:
    (doc_id, n_bytes, n_removed, n_spans, kept_sha256). n_spans counts the
    unbroken runs removed; kept_sha256 is the digest of the remaining bytes.

    Strings overlap, never cross documents, and are judged on the input, not
    on what is left. A null text is empty. Rows without a doc_id are ignored;
    rows that repeat one don't count as earlier than each other, and each loses
    only its own repeated strings. Other columns are ignored.

    Neighbouring windows with the same anchor, the least hash of a few
    consecutive bytes, travel as one string to the anchor's shard, so equal
    windows meet. A suffix array of the shard brings them side by side. Only
    strings whose anchor has enough equal bytes beside it elsewhere enter the
    array, and equal strings enter it once."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_PER_PARTITION
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    packed = texts.mapInArrow(lambda batches: _anchored(batches, window, buckets), PACKED)
    spans = packed.groupBy("bucket").applyInArrow(lambda table: _repeated(table, window), SPANS)
    spans = store(spans, work_dir(spark, "repeated-substrings"), "spans")
    spans = spans.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("start", "length", "digest")).alias("spans"))
    joined = texts.join(spans, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _anchored(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(3)
    for batch in slices(batches, limit=2 << 20):
        batch = batch.take(np.argsort(batch.column("doc_id").to_numpy(), kind="stable"))
        names = batch.column("doc_id").to_numpy()
        data, bounds = flat(batch.column("text"))
        count = len(data) - window + 1
        if count < 1:
            continue
        value = mix(_spans_of(data, ANCHOR))
        place = np.arange(len(value), dtype=np.uint64)
        least = sliding_min(value >> PLACE << PLACE | place, window - ANCHOR + 1) & ((np.uint64(1) << PLACE) - np.uint64(1))
        least = least.astype(np.int64)
        doc = np.repeat(np.arange(len(names)), np.diff(bounds))
        whole = doc[:count] == doc[window - 1 :]
        new = np.ones(count, bool)
        new[1:] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
        edge = np.flatnonzero(new)
        run = np.diff(np.append(edge, count))[whole[edge]]
        begin = edge[whole[edge]]
        if not len(begin):
            continue
        raw, size = data.tobytes(), run + window - 1
        strings = [raw[a:b] for a, b in zip(begin.tolist(), (begin + size).tolist())]
        # the first document of each string sends it; later ones have it removed
        seen: dict[bytes, int] = {}
        own = names[doc[begin]]
        settled = own > own[np.fromiter((seen.setdefault(s, i) for i, s in enumerate(strings)), np.int64, len(strings))]
        heads = settled_heads(settled, begin, run)
        own, begin, settled, size = own[heads], begin[heads], settled[heads], np.add.reduceat(run, heads) + window - 1
        digest = np.zeros(len(begin), np.int64)
        digest[settled] = range_hashes(data, begin[settled], size[settled])
        bucket = np.where(settled, mix(own.astype(np.uint64)), mix(value[least[begin]])) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        rows = []
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            text = packer.compress(b"".join([strings[i] for i in heads[part[~settled[part]]].tolist()]))
            fields = own[part], begin[part] - bounds[doc[begin[part]]], np.where(settled[part], -size[part], size[part]), least[begin[part]] - begin[part], digest[part[settled[part]]]
            rows.append((int(bucket[part[0]]), text, *(packer.compress(x.astype(np.int64).tobytes()) for x in fields)))
        arrays = [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 6])]
        yield pa.RecordBatch.from_arrays(arrays, names=[x.split()[0] for x in PACKED.split(", ")])


def _spans_of(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive bytes, by doubling."""
    out, done, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    single = {1: out}
    while done * 2 <= width:
        out = out[:-done] * np.uint64(pow(factor, done, 1 << 64)) + out[done:]
        done *= 2
        single[done] = out
    rest = width - done
    while rest:
        step = 1 << rest.bit_length() - 1
        more = single[step][done:]
        out = out[: len(more)] * np.uint64(pow(factor, step, 1 << 64)) + more
        done, rest = done + step, rest - step
    return out


def _repeated(table: pa.Table, window: int) -> pa.Table:
    """The bytes to remove because of the windows of one shard."""
    release()
    read = zstandard.ZstdDecompressor().decompress
    own, at, size, anchor, digest = (np.concatenate([np.frombuffer(read(x.as_py()), np.int64) for x in table[n]]) for n in ("docs", "starts", "sizes", "anchors", "digests"))
    done = size < 0
    found = [(own[done], at[done], -size[done], digest)]
    own, at, size, anchor = own[~done], at[~done], size[~done], anchor[~done]
    data = np.frombuffer(b"".join(read(x.as_py()) for x in table["strings"]), np.uint8)
    begin = np.cumsum(size) - size
    # a shared window has half of its bytes outside the anchor on one side of it
    side = (window - ANCHOR) // 2
    width = ANCHOR + side
    near = np.zeros(len(own), bool)
    for first in (begin + anchor, begin + anchor - side):
        inside = np.flatnonzero((first >= begin) & (first + width <= begin + size))
        key = np.zeros(len(inside), np.uint64)
        for i in range(width):
            key = key * np.uint64(0x9E3779B97F4A7C15) + data[first[inside] + i]
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        near[inside[times[which] > 1]] = True
    chosen = np.flatnonzero(near)
    if len(chosen):
        raw = data.tobytes()
        texts = [raw[a:b] for a, b in zip(begin[chosen].tolist(), (begin + size)[chosen].tolist())]
        numbers: dict[bytes, int] = {}
        string = np.fromiter((numbers.setdefault(x, len(numbers)) for x in texts), np.int64, len(texts))
        first = np.full(len(numbers), np.iinfo(np.int64).max)
        np.minimum.at(first, string, own[chosen])
        shard = np.frombuffer(bytes([END]).join(numbers) + bytes([END]), np.uint8)
        length = np.fromiter(map(len, numbers), np.int64, len(numbers))
        start = np.cumsum(length + 1) - length - 1
        earliest = _earliest(shard, np.repeat(first, length + 1), window)
        run = length[string] - window + 1
        hit = earliest[ranges(start[string], run)] < np.repeat(own[chosen], run)
        row = np.repeat(np.arange(len(chosen)), run)
        same = row[1:] == row[:-1]
        a = np.flatnonzero(hit & ~np.append(False, hit[:-1] & same))
        b = np.flatnonzero(hit & ~np.append(hit[1:] & same, False))
        offset = a - (np.cumsum(run) - run)[row[a]]
        digest = range_hashes(data, begin[chosen][row[a]] + offset, b - a + window)
        found.append((own[chosen][row[a]], at[chosen][row[a]] + offset, b - a + window, digest))
    return pa.table({name: pa.array(np.concatenate(x)) for name, x in zip(("doc_id", "start", "length", "digest"), zip(*found))})


def _earliest(shard: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """For each position, the smallest owner of the window that starts there."""
    array = suffix_array(shard, window)
    words = _words(np.append(shard, np.zeros(window, np.uint8)))
    one, two = array[1:], array[:-1]
    # in the order of the text, whether the neighbour before it in the array agrees in a whole window
    common = np.zeros(len(shard), bool)
    common[one] = np.logical_and.reduce([words[one + i] == words[two + i] for i in [*range(0, window - 8, 8), window - 8]])
    group = np.cumsum(~common[array]) - 1
    least = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, owner[array])
    out = np.empty(len(shard), np.int64)
    out[array] = least[group]
    return out


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position, as one number."""
    out = data.astype(np.uint64)
    for step in (1, 2, 4):
        out = out[:-step] << np.uint64(8 * step) | out[step:]
    return out


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The positions of ``text`` in the order of what follows them, exact in at
    least the first ``depth`` bytes. The end counts as smaller than any byte.

    Induced sorting: a position is of type S if its suffix is smaller than the
    next one, else L. The leftmost positions of S runs (LMS) are sorted first:
    one induction sorts the pieces between them, and pairs of their ranks are
    ranked again until they reach ``depth``. Their order then induces that of
    all other suffixes. Both inductions handle a whole bucket at once."""
    n = len(text)
    change = np.flatnonzero(np.diff(text.astype(np.int16)))
    smaller = np.zeros(n, bool)  # a run has the type of its last position
    smaller[:-1] = np.repeat(np.append(text[change] < text[change + 1], False), np.diff(np.concatenate(([-1], change, [n - 1]))))[: n - 1]
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lms) > 1:
        order = _induce(text, smaller, lms[np.argsort(text[lms], kind="stable")])
        mark = np.zeros(n, bool)
        mark[lms] = True
        order = order[mark[order]]
        rank = np.zeros(n, np.int64)
        rank[order] = np.cumsum(np.append(True, _differ(text, order, np.append(lms, n), np.searchsorted(lms, order))))
        names, reach = np.append(rank[lms], 0), 1
        while reach < depth and names.max() < len(lms):  # each piece has two bytes or more
            later = np.append(names[reach:], np.zeros(min(reach, len(names)), np.int64))[: len(names)]
            names = np.unique(names * (len(names) + 1) + later, return_inverse=True)[1]
            reach *= 2
        lms = lms[np.argsort(names[:-1], kind="stable")]
    return _induce(text, smaller, lms)


def _differ(text: np.ndarray, order: np.ndarray, ends: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """Whether each LMS piece differs from the one before it in ``order``."""
    size = np.minimum(ends[piece + 1] + 1, len(text)) - order
    out = size[1:] != size[:-1]
    left, k = np.flatnonzero(~out), 0
    while len(left):
        unlike = text[order[left] + k] != text[order[left + 1] + k]
        out[left[unlike]] = True
        k += 1
        left = left[~unlike & (size[left] > k)]
    return out


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Sort all suffixes, given the LMS ones in order (by first byte at least)."""
    count = np.bincount(text, minlength=256)
    tail = np.cumsum(count)
    head = tail - count
    larger = np.bincount(text[~smaller], minlength=256)
    seeds = np.searchsorted(text[lms], np.arange(257))
    out = np.full(len(text), -1, np.int64)

    def place(found: np.ndarray, fill: np.ndarray, step: int) -> None:
        key = text[found]
        order = np.argsort(key, kind="stable")
        size = np.bincount(key, minlength=256)
        inside = np.arange(len(found)) - np.repeat(np.cumsum(size) - size, size)
        out[fill[key[order]] + step * inside] = found[order]
        fill += step * size

    fill = head.copy()
    fill[text[-1]] += 1
    out[head[text[-1]]] = len(text) - 1  # nothing follows the last suffix
    for c in np.flatnonzero(count):
        at = head[c]
        while at < fill[c]:  # suffixes of this bucket can bring in more of it
            before, at = out[at : fill[c]] - 1, fill[c]
            before = before[before >= 0]
            place(before[~smaller[before]], fill, 1)
        before = lms[seeds[c] : seeds[c + 1]] - 1
        place(before[before >= 0], fill, 1)
    fill = tail - 1
    for c in np.flatnonzero(count)[::-1]:
        at = tail[c] - 1
        while at > fill[c]:
            before, at = out[fill[c] + 1 : at + 1][::-1] - 1, fill[c]
            before = before[before >= 0]
            place(before[smaller[before]], fill, -1)
        before = out[head[c] : head[c] + larger[c]][::-1] - 1
        before = before[before >= 0]
        place(before[smaller[before]], fill, -1)
    return out


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of the texts."""
    for batch in slices(batches):
        data, bounds = flat(batch.column("text"))
        spans = batch.column("spans")
        doc = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
        start, size, digest = (spans.flatten().field(name).to_numpy() for name in ("start", "length", "digest"))
        # another text with the same doc_id can have other bytes there
        own = bounds[doc] + start + size <= bounds[doc + 1]
        doc, start, size, digest = doc[own], start[own], size[own], digest[own]
        own = range_hashes(data, bounds[doc] + start, size) == digest
        doc, start, size = doc[own], start[own], size[own]
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, bounds[doc] + start, 1)
        np.add.at(change, bounds[doc] + start + size, -1)
        gone = np.cumsum(change)[:-1] > 0
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        filled = bounds[:-1][np.diff(bounds) > 0]
        first[filled] = gone[filled]
        removed, runs = (np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (gone, first))
        raw, until = data[~gone].tobytes(), np.append(0, np.cumsum(~gone))[bounds].tolist()
        digests = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(until, until[1:])]
        arrays = [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(removed), pa.array(runs), pa.array(digests, pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
