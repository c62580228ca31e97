"""Packing of tokenized documents into training sequences of fixed length.

A document longer than a sequence fills whole sequences first. The remainders are
packed by first-fit decreasing: the longest first, each into the first sequence with
room for it. A tournament tree over the free room of the sequences finds that one in
logarithmic time. Groups of documents are packed independently of each other; a hash
of the id deals the documents out, so each group has the same mix of lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.tokens import Coder, texts_of

GROUP = 4096


class FreeRoom:
    """A tournament tree whose leaves are the free room of the sequences and whose nodes hold the larger child."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(sequences - 1, 0).bit_length()
        self.tree = [length] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first sequence that has it free."""
        tree, node = self.tree, 1
        while node < self.leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        tree[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return found


def first_fit_decreasing(sizes: np.ndarray, length: int) -> np.ndarray:
    """The sequence of each item, numbered from 0."""
    room, found = FreeRoom(len(sizes), length), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable"):
        found[i] = room.place(int(sizes[i]))
    return found


def _cuts(fill: int) -> list[int]:
    """Powers of two that make up ``fill``, the largest first."""
    return [1 << b for b in range(fill.bit_length() - 1, -1, -1) if fill >> b & 1]


def pack_group(counts: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Pieces of documents with these token counts: document, start, length, sequence, offset.

    The emptiest sequence of the group is cut into sequences whose lengths are powers of
    two, which need no padding.
    """
    full, rest = counts // length, counts % length
    doc = np.repeat(np.arange(len(counts)), full)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
    pieces = [(doc, nth * length, np.full(len(doc), length), np.arange(len(doc)), np.zeros(len(doc), np.int64))]
    left = np.flatnonzero(rest)
    if len(left):
        size, to = rest[left], first_fit_decreasing(rest[left], length)
        order = np.argsort(to, kind="stable")
        left, size, to = left[order], size[order], to[order]
        fill = np.bincount(to, size).astype(np.int64)
        offset = np.cumsum(size) - size - np.repeat(np.cumsum(fill) - fill, np.bincount(to))
        start, to = full[left] * length, to + len(doc)
        emptiest = int(np.argmin(fill))
        if fill[emptiest] & (fill[emptiest] - 1):
            own = to == emptiest + len(doc)
            pieces.append(_recut(left[own], start[own], size[own], _cuts(int(fill[emptiest])), len(doc) + len(fill)))
            left, start, size, to, offset = (x[~own] for x in (left, start, size, to, offset))
        pieces.append((left, start, size, to, offset))
    return dict(zip(("doc", "start", "length", "sequence", "offset"), map(np.concatenate, zip(*pieces)), strict=True))


def _recut(doc: np.ndarray, start: np.ndarray, size: np.ndarray, lengths: list[int], sequence: int) -> tuple[np.ndarray, ...]:
    """The pieces of one sequence, dealt in order to new sequences of the given lengths."""
    ends, stops = np.cumsum(size), np.cumsum(lengths)
    marks = np.unique(np.r_[0, ends, stops])
    begin, end = marks[:-1], marks[1:]
    of, to = np.searchsorted(ends, begin, side="right"), np.searchsorted(stops, begin, side="right")
    return doc[of], start[of] + begin - (ends - size)[of], end - begin, to + sequence, begin - (stops - np.array(lengths))[to]


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of sequences of at most ``length`` tokens: ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``.

    ``vocabulary`` is the path of a file for ``Coder`` that every executor can read. A document is its
    tokens and then ``end_id``; ``start`` counts its tokens before the piece and ``ids`` holds the
    piece's tokens as little-endian unsigned 32-bit integers. Each token lies in one piece, and the
    pieces of a sequence follow each other from offset 0. A null or empty text is ``end_id`` alone;
    rows with equal or null ids are packed as documents of their own.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, done = Coder(vocabulary), TaskContext.get().partitionId() << 40
        rests: list[np.ndarray] = []  # what a document leaves over once it has filled whole sequences
        keys: list[pa.Array] = []
        sizes: list[int] = []

        def rows(doc: pa.Array, start: np.ndarray, raw: list[bytes], size: np.ndarray, sequence: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
            lengths = np.array([len(x) // 4 for x in raw], np.int64)
            return pa.RecordBatch.from_arrays([doc, *map(pa.array, (start, lengths)), pa.array(raw, pa.binary()), *map(pa.array, (size, sequence, offset))], names)

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal done
            counts, total, ids = np.array([len(x) for x in rests]), np.array(sizes), pa.concat_arrays(keys)
            p = pack_group(counts, length)
            for at in range(0, len(p["doc"]), GROUP):
                doc, start, size, sequence, offset = (x[at : at + GROUP] for x in p.values())
                raw = [rests[d][s : s + n].tobytes() for d, s, n in zip(doc, start, size, strict=True)]
                yield rows(ids.take(pa.array(doc)), (total - counts)[doc] + start, raw, total[doc], sequence + done, offset)
            done += int(p["sequence"].max()) + 1
            for held in (rests, keys, sizes):
                held.clear()

        for batch in batches:
            for i, text in enumerate(texts_of(batch.column(1))):
                ids = np.append(coder.encode(text), end_id).astype("<u4")
                key, full = batch.column(0).take(pa.array([i])), len(ids) // length
                for at in range(0, full, GROUP):
                    start = np.arange(at, min(at + GROUP, full))
                    raw = [ids[s * length : (s + 1) * length].tobytes() for s in start]
                    yield rows(key.take(pa.array(np.zeros(len(start), np.int64))), start * length, raw, np.full(len(start), len(ids)), start + done, np.zeros(len(start), np.int64))
                done += full
                if len(ids) % length:
                    rests.append(ids[full * length :].copy())
                    keys.append(key)
                    sizes.append(len(ids))
                if len(rests) == GROUP:
                    yield from packed()
        if rests:
            yield from packed()

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [T.LongType(), T.LongType(), T.BinaryType(), T.LongType(), T.LongType(), T.LongType()]
    return docs.select("doc_id", "text").hint("rebalance", F.col("doc_id")).mapInArrow(pack, T.StructType(
        [docs.schema["doc_id"], *[T.StructField(n, k) for n, k in zip(names[1:], kinds, strict=True)]]))
