"""Token ids of whole texts from a vocabulary file, and token counts of their sections.

Each document is encoded once. The tokens of a byte-level vocabulary stand for the bytes of the
text in order, so their lengths add up to their positions, and these tell which section each
token belongs to: the counts of a document's sections sum to its own.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Where the byte-level vocabularies split a text before they join bytes to tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The token that no vocabulary file lists; its id follows those of the file.
END_OF_TEXT = "<|endoftext|>"
# Unicode's white space, in runs that are too long for the splitting pattern's look ahead.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class Coder:
    """A byte-level vocabulary: a file with a line for each token, its bytes in base 64 and its id.

    Where a text holds ``END_OF_TEXT``, that is one token.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ids = {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}
        end = max(ids.values()) + 1
        self.coding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={END_OF_TEXT: end})
        self.lengths = np.zeros(end + 1, np.int64)
        self.lengths[end] = len(END_OF_TEXT)
        for token, number in ids.items():
            self.lengths[number] = len(token)

    def encode(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last space before a word belongs to the word.
            end = run.end() - (run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end()))
            parts += [self._plain(text[at : run.start()]), np.array(self.coding._encode_single_piece(text[run.start() : end]), np.uint32)]
            at = end
        return np.concatenate([*parts, self._plain(text[at:])]) if parts else self._plain(text)

    def _plain(self, text: str) -> np.ndarray:
        return self.coding.encode_to_numpy(text, allowed_special="all")


def texts_of(column: pa.Array) -> Iterator[str]:
    """The texts one by one, an empty one for null."""
    for at in range(0, len(column), 256):
        yield from pc.fill_null(column.slice(at, 256), "").to_pylist()


def byte_starts(text: np.ndarray, starts: list[int] | None) -> np.ndarray:
    """Where sections begin in the bytes of a text: at the given characters, or at each line."""
    if starts is None:
        return np.r_[0, np.flatnonzero(text == 10) + 1]
    characters = np.r_[np.flatnonzero((text & 0xC0) != 0x80), len(text)]
    return characters[np.minimum(np.array(starts or [0], np.int64), len(characters) - 1)]


def section_of_tokens(spans: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token; sections follow each other from the given starts.

    A token over a boundary goes to the section of its first byte (``first``), to that of its last
    (``last``), or to the one that holds most of it, the earlier of equal ones (``most``).
    """
    first = np.searchsorted(starts, spans[:, 0], side="right") - 1
    if rule == "first":
        return first
    last = np.searchsorted(starts, np.maximum(spans[:, 1] - 1, spans[:, 0]), side="right") - 1
    if rule == "last":
        return last
    best, ends = first.copy(), np.r_[starts[1:], np.iinfo(np.int64).max]
    for i in np.flatnonzero(last > first):
        held = [min(spans[i, 1], ends[s]) - max(spans[i, 0], starts[s]) for s in range(first[i], last[i] + 1)]
        best[i] = first[i] + int(np.argmax(held))
    return best


def count_section_tokens(docs: DataFrame, vocabulary: str, sections: str | None = None, rule: str = "first") -> DataFrame:
    """``(doc_id, section, start, n_tokens)`` for every section of every row of ``docs``.

    ``vocabulary`` is the path of a file for ``Coder`` that every executor can read. A section reaches
    from its ``start``, in UTF-8 bytes, to the next one; ``sections`` names a column with the ascending
    starts of a row's sections in characters, and without it each line is a section. The first section also takes
    what comes before its start, so every token is counted once. See ``section_of_tokens`` for
    ``rule``. A null or empty text has one section without tokens; rows with equal or null ids are
    counted on their own.
    """
    if rule not in ("first", "last", "most"):
        raise ValueError(f"unknown rule: {rule}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(vocabulary)
        for whole in batches:
            for batch in (whole.slice(at, 1024) for at in range(0, whole.num_rows, 1024)):
                starts, counts = [], []
                for i, text in enumerate(texts_of(batch.column(1))):
                    given = (batch.column(2)[i].as_py() or []) if sections else None
                    begins = byte_starts(np.frombuffer(text.encode(), np.uint8), given)
                    ends = np.cumsum(coder.lengths[coder.encode(text)])
                    spans = np.stack([np.r_[0, ends[:-1]][: len(ends)], ends], 1)
                    owner = np.maximum(section_of_tokens(spans, begins, rule), 0)
                    starts.append(begins)
                    counts.append(np.bincount(owner, minlength=len(begins)))
                sizes = np.array([len(x) for x in starts])
                row = np.repeat(np.arange(len(sizes)), sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(np.concatenate([np.arange(n) for n in sizes])),
                     pa.array(np.concatenate(starts)), pa.array(np.concatenate(counts))], ["doc_id", "section", "start", "n_tokens"])

    return docs.select("doc_id", "text", *([sections] if sections else [])).mapInArrow(count, T.StructType(
        [docs.schema["doc_id"], *[T.StructField(n, T.LongType()) for n in ("section", "start", "n_tokens")]]))
