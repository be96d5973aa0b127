"""Link documents whose sets of word n-grams overlap: exact Jaccard similarity,
found with signature trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.tables import store
from flowscope.llm.texts import LOWER, flat, hashes, mix, ranges, release, rolling, slices, word_bounds, word_codes
from flowscope.operators.graph import components
from flowscope.session import join_path, temporary_work, work_dir

SETS = "doc_id long, n long, digest long, sketch binary, bucket int, signatures binary, sets binary"
#: Children of a node of the signature tree.
FANOUT = 8
#: Bytes of texts and their signatures in a tile, the part of a block that a
#: task holds.
TILE = 4 << 20
#: Most bytes of a signature.
SIGNATURE = 4096
#: Sets of a large block that are compared with all its others.
HUBS = 16


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80, tile: int = TILE) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100: (doc_id, n_shingles,
    component_id), one row per row of ``docs`` with a doc_id. component_id is
    the smallest doc_id that can be reached by links.

    Letters A to Z are compared in lower case. A text with fewer words than a
    shingle is one shingle; a text without words, or null, has none and links
    with nothing. Rows without a doc_id are left out; rows that repeat one are
    documents of their own. Other columns are ignored.

    1. Equal sets become one set. The set's shingles are dealt into so many
       parts that two similar sets must agree in a whole part, whatever the
       others hold. Parts are hashed; equal hashes mark sets worth comparing.
       A common phrase marks many unrelated texts, so short sketches of the
       sets then rule out most pairs that are too far apart (``_close``).
    2. Sets connected by what is left form a block. A block of more than
       ``tile`` bytes is dealt into tiles (``_link_tiles``). Larger ones take
       more memory, and send each text of a large block to fewer tasks.
    3. In each block or tile a signature tree compares the sets exactly
       (``_link``)."""
    folder = work_dir(docs.sparkSession, "similar-documents")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    with temporary_work(docs.sparkSession):  # the marks are by far the largest table
        found = texts.mapInArrow(lambda batches: _parts(batches, words, percent, buckets), SETS)
        found = store(found, work_dir(docs.sparkSession, "similar-marks"), "sets")
        sets = store(found.where("doc_id is not null").select("doc_id", "n", "digest"), folder, "sets")
        marks = found.where("doc_id is null").select("bucket", "signatures", "sets")
        groups = marks.groupBy("bucket").applyInArrow(_marked, "group long, digest long").distinct()
        sketches = found.where("n > 0").groupBy("digest").agg(F.min("n").alias("n"), F.min("sketch").alias("sketch"))
        groups = groups.join(sketches, "digest").withColumn("task", F.pmod("group", F.lit(buckets)))
        blocks = components(groups.groupBy("task").applyInArrow(lambda table: _close(table, percent), "a long, b long"), join_path(folder, "blocks"))
        del found, marks, groups, sketches
    firsts = store(sets.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.min("n").alias("n")), folder, "firsts")
    # most documents are in no block, so the few that are go to the texts
    members = store(firsts.join(blocks, F.col("digest") == F.col("node")).select("first", "digest", "n", F.col("component").alias("block")), folder, "members")
    # members grow with the corpus: always a join that can be split and spilled
    shipped = texts.join(members.hint("merge"), F.col("doc_id") == F.col("first")).select(
        "text", "first", "digest", "n", "block", (F.octet_length("text") + SIGNATURE).cast("long").alias("size"), F.col("digest").alias("component")
    )
    shipped = store(shipped, folder, "texts")
    # at most one row for each ``tile`` bytes of the corpus
    large = store(shipped.groupBy("block").agg(F.sum("size").alias("_size")).where(F.col("_size") > tile).select("block"), folder, "large")
    small = shipped.join(F.broadcast(large), "block", "left_anti").withColumn("task", F.pmod(F.xxhash64("block"), F.lit(buckets)))
    linked = _compare(small, words, percent).select("digest", "linked")
    if large.head(1):
        linked = linked.union(_link_tiles(shipped.join(F.broadcast(large), "block"), words, percent, folder, tile))
    linked = store(linked, folder, "linked").groupBy("digest").agg(F.min("linked").alias("linked"))
    final = firsts.join(linked, "digest", "left").select(F.col("digest").alias("_d"), F.coalesce("linked", "first").alias("component_id"))
    some = sets.where("n > 0").join(final, F.col("digest") == F.col("_d")).select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return some.union(sets.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id")))


def _compare(shipped: DataFrame, words: int, percent: int) -> DataFrame:
    """Link the sets that share a task and a block."""
    sent = shipped.select("task", "block", "first", "digest", "component", "text")
    return sent.groupBy("task").applyInArrow(lambda table: _link_blocks(table, words, percent), "digest long, root long, linked long")


def _link_tiles(sets: DataFrame, words: int, percent: int, folder: str, tile: int) -> DataFrame:
    """Link the sets of large blocks: (digest, linked).

    Each tile is first linked within itself and with a few hubs, random sets
    of its block, which joins most copies of a common text. What is still
    apart is then compared tile by tile. Two tiles of one component need no
    comparison, nor do two whose sizes differ too much."""
    tiled = _tiles(sets, ["block"], join_path(folder, "first-cells"), tile)
    hubs = store(sets.groupBy("block", F.pmod("digest", F.lit(HUBS)).alias("_turn")).agg(F.min("digest").alias("digest")).select("digest"), folder, "hubs")
    every = store(tiled.select("block", "tile").distinct(), folder, "tiles")
    spread = tiled.join(F.broadcast(hubs), "digest").withColumnRenamed("tile", "_own").join(every, "block").where("tile != _own")
    near = tiled.unionByName(spread.drop("_own")).withColumn("task", F.xxhash64("block", "tile"))
    near = store(_compare(near, words, percent).select(F.col("digest").alias("a"), F.col("root").alias("b")), folder, "near")

    joined = components(near, join_path(folder, "joined")).select(F.col("node").alias("_n"), F.col("component").alias("_c"))
    sets = sets.join(joined, F.col("digest") == F.col("_n"), "left").withColumn("component", F.coalesce("_c", "digest")).drop("_n", "_c")
    sets = store(sets, folder, "apart")
    wide = store(sets.groupBy("component").agg(F.sum("size").alias("_size")).where(F.col("_size") > tile).select(F.col("component").alias("wide")), folder, "wide")
    # components of more than a tile have tiles of their own, the others share some
    tiled = _tiles(
        sets.join(F.broadcast(wide), F.col("component") == F.col("wide"), "left").withColumns({"whole": F.col("wide").isNotNull(), "wide": F.coalesce("wide", F.lit(0))}),
        ["block", "whole", "wide"],
        join_path(folder, "second-cells"),
        tile,
    )
    tiled = tiled.withColumn("at", F.struct("whole", "wide", "tile"))
    ends = store(tiled.groupBy("block", "at").agg(F.min("n").alias("low"), F.max("n").alias("high")), folder, "ends")
    other = ends.select("block", *(F.col(x).alias(f"_{x}") for x in ("at", "low", "high")))
    apart = ~F.col("at.whole") | ~F.col("_at.whole") | (F.col("at.wide") != F.col("_at.wide"))
    close = (F.col("high") * 100 >= F.col("_low") * percent) & (F.col("_high") * 100 >= F.col("low") * percent)
    pairs = ends.join(other, "block").where((F.col("at") <= F.col("_at")) & apart & close).withColumn("task", F.xxhash64("block", "at", "_at"))
    pairs = store(pairs.select("block", "task", F.explode(F.array_distinct(F.array("at", "_at"))).alias("at")), folder, "pairs")
    far = _compare(tiled.join(pairs, ["block", "at"]), words, percent).select(F.col("digest").alias("a"), F.col("root").alias("b"))

    # a link to the component it had keeps each set where it was
    links = sets.select(F.col("digest").alias("a"), F.col("component").alias("b")).union(far)
    groups = store(components(links, join_path(folder, "groups")), folder, "grouped")
    own = sets.select("digest", "first").join(groups, F.col("digest") == F.col("node"), "left").select("digest", "first", F.coalesce("component", "digest").alias("component"))
    return own.join(own.groupBy("component").agg(F.min("first").alias("linked")), "component").select("digest", "linked")


def _tiles(sets: DataFrame, keys: list[str], folder: str, size: int) -> DataFrame:
    """Deal the sets of each group into tiles of about ``size`` bytes, in the
    order of the sets' sizes. Sets of one size are dealt by their digests."""
    cells = sets.groupBy(*keys, "n").agg(F.sum("size").alias("_cell"))
    before = F.sum("_cell").over(Window.partitionBy(*keys).orderBy("n")) - F.col("_cell")
    cells = store(cells.withColumn("_before", before), folder, "cells")
    share = F.pmod(F.xxhash64("digest"), F.lit(1 << 20)) / (1 << 20)
    dealt = sets.join(cells, [*keys, "n"]).withColumn("tile", F.floor((F.col("_before") + share * F.col("_cell")) / size))
    return dealt.drop("_cell", "_before")


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and each
    text's bounds among them."""
    data, bounds = flat(column)
    data = LOWER[data]
    starts, ends, first = word_bounds(data, bounds)
    codes, distinct = word_codes(data, starts, ends)
    values = mix(hashes(distinct))[codes]
    doc = np.repeat(np.arange(len(column)), np.diff(first))
    key = rolling(values, words)
    inside = doc[: len(key)] == doc[words - 1 :]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < words))
    few = np.array([rolling(values[first[i] : first[i + 1]], first[i + 1] - first[i])[0] for i in short], np.uint64)
    doc, key = np.append(doc[: len(key)][inside], short), np.append(key[inside], mix(few + np.uint64(1)))
    order = np.lexsort((key, doc))
    doc, key = doc[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    return key[new], np.searchsorted(doc[new], np.arange(len(column) + 1))


def _digests(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    total = np.append(np.uint64(0), np.cumsum(mix(keys)))
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _sketches(keys: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """A bitmap for each set, with at least a bit for each shingle. Every
    shingle flips one bit, so two bitmaps differ in no more bits than the sets
    do in shingles. The number of bits is a power of two: a bitmap folded in
    half is the one of half that size."""
    n = np.diff(bounds)
    words = 1 << np.ceil(np.log2(np.maximum(1, n / 64))).astype(np.int64)
    start = np.cumsum(words) - words
    bit = mix(keys + np.uint64(1)) % np.repeat(words * 64, n).astype(np.uint64)
    flat_bits = np.zeros(int(words.sum()), np.uint64)
    np.bitwise_xor.at(flat_bits, np.repeat(start, n) + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return [flat_bits[a : a + b].tobytes() for a, b in zip(start.tolist(), words.tolist())]


def _size_bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower ends of ranges of set sizes, and the parts dealt in each range.
    Similar sets lie in one range or in two next to each other."""
    ends = [1]
    while ends[-1] < 1 << 40:
        ends.append(max(ends[-1] + 1, -(-ends[-1] * 100 // percent), ends[-1] * 5 // 4))
    low = np.array(ends, np.int64)
    # sets up to sizes a and b differ in (1 - s) / (1 + s) * (a + b) shingles at most
    return low, np.append((100 - percent) * 2 * (low[1:] - 1) // (100 + percent) + 1, 1)


def _parts(batches: Iterator[pa.RecordBatch], words: int, percent: int, buckets: int) -> Iterator[pa.RecordBatch]:
    low, parts = _size_bands(percent)
    names = [x.split()[0] for x in SETS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary(), pa.binary()]
    for batch in slices(batches):
        keys, bounds = shingle_sets(batch.column("text"), words)
        n = np.diff(bounds)
        digest = _digests(keys, bounds)
        rows = len(n)
        empty = [pa.nulls(rows, t) for t in types[4:]]
        sketch = pa.array(_sketches(keys, bounds), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(n), pa.array(digest), sketch, *empty], names=names)
        one = np.unique(digest, return_index=True)[1]
        one = one[n[one] > 0]
        band = np.searchsorted(low, n[one], "right") - 1
        reach = n[one] * 100 >= low[band + 1] * percent  # a larger partner may lie in the next range
        doc, band = np.append(one, one[reach]), np.append(band, band[reach] + 1)
        # few parts are dealt several times over, lest the agreeing one be empty
        times = np.maximum(1, 32 // parts[band])
        turn = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
        doc, band = np.repeat(doc, times), np.repeat(band, times)
        if not len(doc):
            continue
        seed = mix((band * 64 + turn).astype(np.uint64) + np.uint64(1))
        slot = np.cumsum(parts[band]) - parts[band]
        token = keys[ranges(bounds[doc], n[doc])]
        part = mix(token + np.repeat(seed, n[doc])) % np.repeat(parts[band], n[doc]).astype(np.uint64)
        sums = np.zeros(int(parts[band].sum()), np.uint64)
        np.add.at(sums, np.repeat(slot, n[doc]) + part.astype(np.int64), mix(token))
        number = np.arange(len(sums)) - np.repeat(slot, parts[band])
        mark = mix(sums + mix(np.repeat(seed, parts[band]) + number.astype(np.uint64)))
        owner = np.repeat(digest[doc], parts[band])
        mark, owner = mark[sums != 0], owner[sums != 0]
        bucket = (mark % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        edge = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))
        packed = [(x[order][a:b].tobytes()) for x in (mark, owner) for a, b in zip(edge[:-1], edge[1:])]
        half = len(packed) // 2
        arrays = [pa.nulls(half, t) for t in types[:4]] + [pa.array(bucket[order][edge[:-1]]), pa.array(packed[:half], pa.binary()), pa.array(packed[half:], pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def _marked(table: pa.Table) -> pa.Table:
    """The groups of sets that share a mark. A group is named by its sets, so
    that sets which share many marks are one group."""
    release()
    mark = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["signatures"]])
    owner = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["sets"]])
    order = np.lexsort((owner, mark))
    mark, owner = mark[order], owner[order]
    first = np.diff(mark, prepend=~mark[:1]) != 0
    new = first | (np.diff(owner, prepend=~owner[:1]) != 0)
    owner, start = owner[new], np.flatnonzero(first[new])
    size = np.diff(np.append(start, len(owner)))
    group, one = np.unique(mix(np.add.reduceat(mix(owner.view(np.uint64)), start)).view(np.int64), return_index=True)
    group, one = group[size[one] > 1], one[size[one] > 1]
    return pa.table({"group": pa.array(np.repeat(group, size[one])), "digest": pa.array(owner[ranges(start[one], size[one])])})


def _close(table: pa.Table, percent: int) -> pa.Table:
    """Connect the sets of each group whose sketches don't rule out that they
    are similar. Sets of sizes a and b that are similar differ in at most
    (1 - s) / (1 + s) * (a + b) shingles, so no such pair is lost."""
    release()
    table = table.sort_by([("group", "ascending"), ("digest", "ascending")])
    group, digest, n = (table[x].to_numpy() for x in ("group", "digest", "n"))
    sketches = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["sketch"]]
    root = np.arange(len(group))
    edges = np.append(np.flatnonzero(np.diff(group, prepend=~group[:1])), len(group)).tolist()
    for start, end in zip(edges[:-1], edges[1:]):
        words = min(map(len, sketches[start:end]))
        bits = np.stack([np.bitwise_xor.reduce(x.reshape(-1, words), axis=0) for x in sketches[start:end]])
        size, rest = n[start:end], np.arange(end - start)
        while len(rest):
            first, reached, rest = rest[0], [rest[0]], rest[1:]
            while reached and len(rest):
                one = reached.pop()
                differ = np.bitwise_count(bits[rest] ^ bits[one]).sum(axis=1, dtype=np.int64)
                near = differ * (100 + percent) <= (size[rest] + size[one]) * (100 - percent)
                root[start + rest[near]] = start + first
                reached += rest[near].tolist()
                rest = rest[~near]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": pa.array(digest[linked]), "b": pa.array(digest[root[linked]])})


def _link_blocks(table: pa.Table, words: int, percent: int) -> pa.Table:
    """For each set the digest and the doc_id of the first set it is linked
    with. Sets of equal component count as linked."""
    release()
    table = table.sort_by([("block", "ascending"), ("first", "ascending")]).combine_chunks()
    first, block, digest, component = (table[x].to_numpy() for x in ("first", "block", "digest", "component"))
    edges = np.append(np.flatnonzero(np.diff(block, prepend=~block[:1])), len(block))
    root = np.arange(len(first))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a > 1:
            keys, bounds = shingle_sets(table["text"].slice(a, b - a).combine_chunks(), words)
            # another text under the same doc_id is not the one meant
            own = np.flatnonzero(_digests(keys, bounds) == digest[a:b])
            size = np.diff(bounds)[own]
            keys, bounds = keys[ranges(bounds[own], size)], np.append(0, np.cumsum(size))
            if len(own) > 1:
                _, at, group = np.unique(component[a:b][own], return_index=True, return_inverse=True)
                root[a + own] = a + own[_link(keys, bounds, percent, at[group])]
    return pa.table({"digest": table["digest"], "root": pa.array(digest[root]), "linked": pa.array(first[root])})


def _link(keys: np.ndarray, bounds: np.ndarray, percent: int, label: np.ndarray) -> np.ndarray:
    """For each set, the first set of its component; ``label`` has what is
    known of that before.

    The leaves of the tree are the sets in the order of their sizes, those of
    a large component side by side. Every
    node has the bits of all tokens below it, the range of sizes, and the most
    tokens a set has beyond its own bits. Two sets share no more tokens than
    the nodes' common bits and those extra tokens allow. Pairs of nodes that
    can't reach the needed overlap, or whose sets are all connected already,
    are dropped; the rest are opened, down to pairs of sets to be compared."""
    size = np.diff(bounds)
    label = label.copy()

    def compare(one: int, others: np.ndarray) -> None:
        own = keys[bounds[one] : bounds[one + 1]]
        tokens = keys[ranges(bounds[others], size[others])]
        hit = own[np.minimum(np.searchsorted(own, tokens), len(own) - 1)] == tokens
        common = np.add.reduceat(hit.astype(np.int64), np.cumsum(size[others]) - size[others])
        near = others[100 * common >= percent * (size[one] + size[others] - common)]
        if len(near):
            joined = np.unique(label[np.append(near, one)])
            label[np.isin(label, joined)] = joined[0]

    if label.any():
        compare(0, np.flatnonzero(label))  # copies of one text are mostly close to the first
    if not label.any():
        return label
    bits = 1 << int(size.max() * 2 - 1).bit_length()
    bits = max(64, min(bits, SIGNATURE * 8))
    order = np.lexsort((size, np.where(np.bincount(label)[label] > FANOUT, label, -1)))
    leaf = np.zeros((len(size), bits // 64), np.uint64)
    token = keys % np.uint64(bits)
    np.bitwise_or.at(leaf, (np.repeat(np.arange(len(size)), size), (token >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (token & np.uint64(63)))
    leaf = leaf[order]
    levels = [(leaf, size[order], size[order], size[order] - np.bitwise_count(leaf).sum(axis=1).astype(np.int64))]
    while len(levels[-1][0]) > 1:
        at = np.arange(0, len(levels[-1][0]), FANOUT)
        levels.append(tuple(f.reduceat(x, at, axis=0) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), levels[-1])))
    stack = [(len(levels) - 1, np.zeros((1, 2), np.int64))]
    while stack:
        level, pairs = stack.pop()
        if len(pairs) > 4096:
            stack += [(level, pairs[i : i + 4096]) for i in range(0, len(pairs), 4096)]
            continue
        mask, least, most, extra = levels[level]
        a, b = pairs.T
        span = FANOUT**level
        at = np.arange(0, len(size), span)
        lowest, highest = np.minimum.reduceat(label[order], at), np.maximum.reduceat(label[order], at)
        bound = np.bitwise_count(mask[a] & mask[b]).sum(axis=1).astype(np.int64) + np.minimum(extra[a], extra[b])
        bound = np.minimum(bound, np.minimum(most[a], most[b]))
        open_ = (bound * (100 + percent) >= percent * (least[a] + least[b])) & ((lowest[a] != highest[b]) | (lowest[b] != highest[a]))
        a, b = a[open_], b[open_]
        if level == 0:
            for one in np.unique(a):
                others = order[b[a == one]]
                others = others[label[others] != label[order[one]]]
                if len(others):
                    compare(int(order[one]), others)
        elif len(a):
            step = np.arange(FANOUT)
            left = np.repeat(a[:, None] * FANOUT + step, FANOUT, axis=1).ravel()
            right = np.tile(b[:, None] * FANOUT + step, (1, FANOUT)).ravel()
            count = len(levels[level - 1][0])
            keep = (left < count) & (right < count) & (left < right if level == 1 else left <= right)
            stack.append((level - 1, np.stack([left[keep], right[keep]], axis=1)))
    return label
