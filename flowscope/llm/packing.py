"""Pack tokenised documents into fixed-length sequences whose mixture of
sources stays constant."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.tables import store
from flowscope.llm.texts import release
from flowscope.llm.tokens import encoded
from flowscope.session import work_dir

#: Sequences that one task fills in a row.
SEGMENT_SEQUENCES = 512
#: A source waits until so many tokens are due to it, and gives no segment fewer
#: unless it has no more, so that documents aren't cut into shreds.
LEAST_PIECE = 256

ENCODED = "part int, source string, before long, n long, doc_id long, ids binary"
PART = "segment long, source string, at long, doc_id long, start long, doc_tokens long, ids binary"
PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(docs: DataFrame, tokenizer: str, length: int = 4096) -> DataFrame:
    """Cut all documents into pieces and lay them out in sequences of at most
    ``length`` tokens: (doc_id, start, length, doc_tokens, sequence_id,
    offset, ids), one row per piece. ids is an array of little-endian unsigned
    32-bit integers; every id of every document lies in exactly one piece.

    Each source is a queue of its documents' tokens. Deficit round-robin gives
    every sequence the same proportions of sources as the whole corpus. What
    a source gets too much or too little in one sequence is carried to the
    next. The queues are cut into proportional segments that tasks fill side
    by side. Each segment starts where the last one ends in every queue, so
    rounding never adds up, and a source with most of the rows is spread over
    all tasks. A source too small to give every segment a fair piece is dealt
    in whole pieces to some of them. Only a segment's last sequence can be
    shorter.

    A null or empty text has the end id only; a null source is a source of its
    own; rows with a null or repeated doc_id are packed like others."""
    folder = work_dir(docs.sparkSession, "pack")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, queued = TaskContext.get().partitionId(), {}
        for batch, ids, ends in encoded(batches, tokenizer):
            width = np.dtype("<u4")
            before, sources, sizes = [], batch.column("source").to_pylist(), np.diff(ends)
            for source, n in zip(sources, sizes.tolist()):
                before.append(queued.get(source, 0))
                queued[source] = before[-1] + n
            data = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((ends * width.itemsize).astype(np.int32)), pa.py_buffer(ids.astype(width))])
            rows = [pa.array(np.full(len(sizes), part, np.int32)), batch.column("source"), pa.array(before, pa.int64()), pa.array(sizes), batch.column("doc_id"), data]
            yield pa.RecordBatch.from_arrays(rows, names=["part", "source", "before", "n", "doc_id", "ids"])

    tokens = store(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(tokenise, ENCODED), folder, "tokens")
    sums = tokens.groupBy("part", "source").agg(F.sum("n").alias("n"))
    queue = Window.partitionBy("source")
    sums = sums.select(
        F.col("part").alias("_part"),
        F.col("source").alias("_source"),
        (F.sum("n").over(queue.orderBy("part")) - F.col("n")).alias("base"),
        F.sum("n").over(queue).alias("total"),
    )
    sums = store(sums, folder, "queues")
    everything = sums.select("_source", "total").distinct().agg(F.sum("total")).first()[0] or 0
    segments = max(1, -(-everything // (SEGMENT_SEQUENCES * length)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            at, n, total = (columns[x].to_numpy() for x in ("at", "n", "total"))
            shares = np.clip(total // LEAST_PIECE, 1, segments)
            whole, rest = total // shares, total % shares
            bound = lambda g, i: g * int(whole[i]) + g * int(rest[i]) // int(shares[i])
            # small sources don't all begin with the same segment
            shift = [zlib.crc32((x or "").encode()) % segments if n < segments else 0 for x, n in zip(columns["source"].to_pylist(), shares)]
            rows: list[tuple[int, int, int, int]] = []
            for i in range(len(at)):
                start, end, g = int(at[i]), int(at[i] + n[i]), int(at[i]) * int(shares[i]) // int(total[i])
                while start < end:
                    while bound(g + 1, i) <= start:
                        g += 1
                    stop = min(end, bound(g + 1, i))
                    rows.append(((g * segments // int(shares[i]) + shift[i]) % segments, i, start, stop - start))
                    start = stop
            if not rows:
                continue
            segment, row, begin, size = np.array(rows, np.int64).T
            data = columns["ids"].take(pa.array(row)) if len(row) > len(at) else columns["ids"]
            if len(row) > len(at):
                skip = begin - at[row]
                data = pa.array([x.as_buffer().slice(int(a) * 4, int(b) * 4).to_pybytes() for x, a, b in zip(data, skip, size)], pa.binary())
            row = pa.array(row)
            out = [pa.array(segment), columns["source"].take(row), pa.array(begin), columns["doc_id"].take(row), pa.array(begin - at[row.to_numpy()]), columns["n"].take(row), data]
            yield pa.RecordBatch.from_arrays(out, names=[x.split()[0] for x in PART.split(", ")])

    same = (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source"))
    queued = tokens.join(sums, same).select("source", (F.col("base") + F.col("before")).alias("at"), "n", "total", "doc_id", "ids")
    return queued.mapInArrow(cut, PART).groupBy("segment").applyInArrow(lambda key, table: _fill(key[0].as_py(), table, length), PIECE)


def _fill(segment: int, table: pa.Table, length: int) -> pa.Table:
    """Fill the sequences of one segment by deficit round-robin."""
    release()
    table = table.sort_by([("source", "ascending"), ("at", "ascending")]).combine_chunks()
    ids = [np.frombuffer(x.as_buffer(), "<u4") for x in table["ids"]]
    left = [len(x) for x in ids]
    names = table["source"].to_pylist()
    heads = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
    ends = [*heads[1:], len(names)]
    supply = [sum(left[a:b]) for a, b in zip(heads, ends)]
    gain = [length * x / sum(supply) for x in supply]
    due, pieces, sequence = [0.0] * len(supply), [], 0

    def take(source: int, amount: int, offset: int) -> None:
        due[source] -= amount
        supply[source] -= amount
        while amount:
            row = heads[source]
            part = min(amount, left[row])
            pieces.append((row, len(ids[row]) - left[row], part, sequence, offset))
            left[row] -= part
            amount, offset = amount - part, offset + part
            if not left[row]:
                heads[source] += 1

    while any(supply):
        offset = 0
        due = [x + y for x, y in zip(due, gain)]
        turns = sorted((s for s in range(len(supply)) if supply[s]), key=lambda s: -due[s])
        for least in (LEAST_PIECE, -np.inf):  # then whoever has tokens fills what is left
            for s in turns:
                amount = min(supply[s], length - offset, int(due[s]) if least > 0 else length)
                if amount > 0 and due[s] >= least:
                    take(s, amount, offset)
                    offset += amount
        sequence += 1
    row, skip, size, number, offset = np.array(pieces, np.int64).T
    rows = pa.array(row)
    return pa.table(
        {
            "doc_id": table["doc_id"].take(rows),
            "start": pa.array(table["start"].to_numpy()[row] + skip),
            "length": pa.array(size),
            "doc_tokens": table["doc_tokens"].take(rows),
            "sequence_id": pa.array((segment << 20) + number),
            "offset": pa.array(offset),
            "ids": pa.array([ids[r][a : a + n].tobytes() for r, a, n in zip(row, skip, size)], pa.binary()),
        }
    )
