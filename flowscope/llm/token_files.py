"""Token-id files: one array of ids, and the documents' bounds in it as an
Elias-Fano sequence with select structures."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowscope.llm.tokens import encoded


#: Every so many set bits, the position of one is stored for ``select``.
SELECT_STEP = 256
#: Documents to a record of the file.
RECORD_DOCS = 4096


@dataclass
class EliasFano:
    """A non-decreasing sequence below ``limit``, in about 2 + log2(limit /
    count) bits per value. The low bits of the values lie packed side by side.
    The high bits are unary: value i sets bit (high part + i). Selecting the
    i-th set bit gives a value back without decoding the others."""

    count: int
    limit: int
    low: bytes
    high: bytes
    samples: bytes

    @property
    def low_bits(self) -> int:
        return max(0, (self.limit // max(self.count, 1)).bit_length() - 1)

    @classmethod
    def encode(cls, values: np.ndarray, limit: int) -> EliasFano:
        out = cls(len(values), int(limit), b"", b"", b"")
        bits, values = out.low_bits, values.astype(np.uint64)
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        out.low = np.packbits(low.astype(bool).ravel(), bitorder="little").tobytes()
        at = (values >> np.uint64(bits)).astype(np.int64) + np.arange(len(values))
        high = np.zeros((limit >> bits) + len(values) + 1, bool)
        high[at] = True
        out.high = np.packbits(high, bitorder="little").tobytes()
        out.samples = at[::SELECT_STEP].astype("<u4").tobytes()
        return out

    def _lows(self, index: np.ndarray) -> np.ndarray:
        bits = self.low_bits
        at = index[:, None] * bits + np.arange(bits)
        found = np.frombuffer(self.low, np.uint8)[at >> 3] >> (at & 7).astype(np.uint8) & 1
        return (found.astype(np.int64) << np.arange(bits)).sum(axis=1)

    def select(self, i: int) -> int:
        """Value ``i``: start at the nearest stored position and count bits."""
        sample = int(np.frombuffer(self.samples, "<u4")[i // SELECT_STEP])
        byte, left = sample >> 3, i % SELECT_STEP
        high = np.frombuffer(self.high, np.uint8)
        rest, end = left + int(high[byte] & ((1 << (sample & 7)) - 1)).bit_count(), byte
        while rest >= (ones := int(high[end]).bit_count()):
            rest, end = rest - ones, end + 1
        bit = np.flatnonzero(np.unpackbits(high[end : end + 1], bitorder="little"))[rest]
        return (end * 8 + int(bit) - i << self.low_bits) + int(self._lows(np.array([i]))[0])

    def decode(self) -> np.ndarray:
        at = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[: self.count]
        index = np.arange(self.count)
        return (at - index << self.low_bits) + self._lows(index)


RECORD = (
    "part int, before long, first_doc long, doc_count long, id_count long, width int, doc_span long, "
    "docs_low binary, docs_high binary, docs_samples binary, ends_low binary, ends_high binary, ends_samples binary, ids binary"
)


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every whole text with the tokenizer file ``tokenizer``, close it
    with the end id, and write the ids in ascending doc_id order to ``path``.

    The Parquet files there hold records of up to ``RECORD_DOCS`` documents:
    the ids as one little-endian array of 2 or 4 bytes an id, and the
    documents' ends in it and their doc_ids as Elias-Fano sequences. A null
    text is empty and has the end id only. Rows without a doc_id are left out;
    rows that repeat a doc_id stay side by side. Other columns are ignored. A
    record depends on its own task only, so a lost task is written again."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch, ids, ends in encoded(batches, tokenizer):
            names = batch.column("doc_id").to_numpy()
            for at in range(0, len(names), RECORD_DOCS):
                own, bounds = names[at : at + RECORD_DOCS], ends[at : at + RECORD_DOCS + 1]
                inside = ids[bounds[0] : bounds[-1]]
                width = 2 if inside.max(initial=0) < 1 << 16 else 4
                span = int(own[-1] - own[0]) + 1
                doc, end = EliasFano.encode(own - own[0], span), EliasFano.encode(bounds[1:] - bounds[0], len(inside) + 1)
                row = [part, before, own[0], len(own), len(inside), width, span, doc.low, doc.high, doc.samples, end.low, end.high, end.samples, inside.astype(f"<u{width}").tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names=columns)
                before += len(inside)

    columns, types = zip(*((name, TYPES[kind]) for name, kind in map(str.split, RECORD.split(", "))))
    ordered = docs.where("doc_id is not null").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(records, RECORD).write.option("compression", "zstd").parquet(path)


TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: (doc_id, start, n_tokens, ids), where start
    counts the ids of all documents before this one and ids is an array of
    little-endian unsigned 32-bit integers."""
    files = spark.read.schema(RECORD).parquet(path)
    sums = files.groupBy("part").agg(F.sum("id_count").alias("n"))
    bases = sums.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    placed = files.join(bases, "part").withColumn("before", F.col("before") + F.col("base")).select(*files.columns)
    return placed.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "ids"}
            names = EliasFano(row["doc_count"], row["doc_span"], row["docs_low"], row["docs_high"], row["docs_samples"]).decode()
            ends = EliasFano(row["doc_count"], row["id_count"] + 1, row["ends_low"], row["ends_high"], row["ends_samples"]).decode()
            starts = np.append(0, ends[:-1])
            ids = np.frombuffer(batch.column("ids")[i].as_buffer(), f"<u{row['width']}").astype("<u4")
            offsets = np.append(0, ends * 4).astype(np.int32)
            arrays = [
                pa.array(names + row["first_doc"]),
                pa.array(starts + row["before"]),
                pa.array(ends - starts),
                pa.Array.from_buffers(pa.binary(), len(names), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "n_tokens", "ids"])
