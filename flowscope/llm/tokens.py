"""Token ids of whole texts, encoding every distinct piece of text once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa

from flowscope.llm.texts import flat, piece_codes, ranges, slices

#: Appended to every document.
END_ID = 2
#: Pieces whose ids a worker remembers. Beyond that it forgets the rare ones.
REMEMBERED_PIECES = 400_000
#: Closes each piece when many are encoded as one text.
MARK = " \x01"

# A blank that follows and precedes an ordinary letter or sign starts a piece.
# Letters of two bytes from 0xC3 on, and from 0xE4 on, include no white space;
# the rest of the non-ASCII range does, and isn't cut at.
_ASCII = np.zeros(256, bool)
_ASCII[0x21:0x80] = True
_AFTER = _ASCII.copy()
_AFTER[0xC3:0xE1] = _AFTER[0xE4:] = True
_PAIR = np.zeros(256, bool)
_PAIR[0xC3:0xE0] = True


class Encoder:
    """A tokenizer, and the ids of the pieces it has encoded so far."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.mark = self._encode([MARK])[0]
        self.known: dict[bytes, int] = {}
        self.sizes, self.pool, self.uses = np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def forget(self) -> None:
        """Keep only the pieces that came up in several batches since the last time."""
        often = self.uses > 1
        self.known = {piece: i for i, piece in enumerate(compress(self.known, often.tolist()))}
        self.pool = self.pool[ranges((np.cumsum(self.sizes) - self.sizes)[often], self.sizes[often])]
        self.sizes, self.uses = self.sizes[often], np.zeros(len(self.known), np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def numbers(self, pieces: list[bytes]) -> np.ndarray:
        """The place of each piece in ``sizes``; encodes those not yet known."""
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        plain, odd = [], []
        for piece in pieces:
            if piece not in self.known:
                text = piece.decode()
                # one blank, then visible characters at both ends: such pieces can't merge with a mark beside them
                (plain if text[0] == " " and text.strip() == text[1:] != "" and "\x01" not in text else odd).append(text)
        sizes, pool = [self.sizes], [self.pool]
        for ids in self._encode([MARK.join(plain[i : i + 200]) + MARK for i in range(0, len(plain), 200)]):
            ends = np.flatnonzero(ids == self.mark[-1]) + 1
            sizes.append(np.diff(ends, prepend=0) - len(self.mark))
            pool.append(np.delete(ids, (ends[:, None] - np.arange(1, len(self.mark) + 1)).ravel()))
        for ids in self._encode(odd):
            sizes.append(np.array([len(ids)]))
            pool.append(ids)
        self.known.update((text.encode(), i) for i, text in enumerate(plain + odd, len(self.known)))
        self.sizes, self.pool = np.concatenate(sizes), np.concatenate(pool)
        numbers = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        self.uses = np.append(self.uses, np.zeros(len(self.known) - len(self.uses), np.int64))
        self.uses[numbers] += 1
        return numbers


#: One per worker and tokenizer file.
_encoder = lru_cache(maxsize=2)(Encoder)


def _pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the pieces that can be encoded on their own, and the number
    of pieces before each text. Byte-level and word-level BPE never merge
    across a blank between two visible characters."""
    start = np.zeros(len(data), bool)
    if len(data) > 2:
        before = _ASCII[data[:-2]].copy()
        before[1:] |= _PAIR[data[:-3]] & (data[1:-2] >= 0x80)
        start[1:-1] = (data[1:-1] == 0x20) & before & _AFTER[data[2:]]
    start[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    starts = np.flatnonzero(start)
    return starts, np.searchsorted(starts, bounds)


def encode(column: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each text closed by ``END_ID``, and each text's
    bounds among them. Equal to encoding every whole text by itself."""
    encoder = _encoder(path)
    data, bounds = flat(column)
    starts, first = _pieces(data, bounds)
    codes, distinct = piece_codes(data, np.diff(np.append(starts, len(data))))
    codes = encoder.numbers(distinct.tolist())[codes]
    sizes = encoder.sizes
    per_piece = sizes[codes]
    before = np.append(0, np.cumsum(per_piece))
    ends = before[first[1:]] + np.arange(1, len(column) + 1)
    out = np.full(len(column) + int(before[-1]), END_ID, np.uint32)
    inside = np.ones(len(out), bool)
    inside[ends - 1] = False
    out[inside] = encoder.pool[ranges((np.cumsum(sizes) - sizes)[codes], per_piece)]
    return out, np.append(0, ends)


def encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in slices(batches, limit=8 << 20):
        yield batch, *encode(batch.column("text"), path)
