"""Words of many texts at once, as numpy arrays of positions and hashes.

A word is a run of bytes other than the ASCII white space 0x09-0x0D and 0x20;
UTF-8 never uses those bytes inside a longer character. Hashing works on the
concatenated bytes of a block of texts: the hash of a word, and of any run of
consecutive words, is a difference of prefix sums, so it costs the same for a
run of 5 words as for one of 50 and needs no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C13
_RUN_BASE = 0xC2B2AE3D27D4EB4B
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE_LOWER = _BYTE_CODE.copy()
_BYTE_CODE_LOWER[65:91] = _BYTE_CODE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits, so that their order is random."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_sums(codes: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(base, len(codes)), out=sums[1:])
    return sums


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, code: np.ndarray = _BYTE_CODE) -> np.ndarray:
    """A hash of the bytes of each run."""
    sums = prefix_sums(code[data], _BASE)
    back = powers(inverse(_BASE), len(data) + 1)
    return scramble((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of a block of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; text ``i`` has the
    bytes ``offsets[i]:offsets[i + 1]`` and the words ``first[i]:first[i + 1]``.
    ``space`` tells for each byte whether it parts words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, space: np.ndarray = _SPACE):
        self.data, self.offsets = data, offsets
        n = len(data)
        space = space[data]
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        begins, stops = ~space, ~space
        begins[1:] &= space[:-1] | edge[1:n]
        stops[:-1] &= space[1:] | edge[1:n]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self._code = _BYTE_CODE_LOWER if lower else _BYTE_CODE
        self._hashes: np.ndarray | None = None
        self._sums: np.ndarray | None = None

    def byte_runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each run."""
        return byte_hashes(self.data, starts, ends, self._code)

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = self.byte_runs(self.starts, self.ends)
        return self._hashes

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the words of each run, equal for equal word sequences."""
        if self._sums is None:
            self._sums = prefix_sums(self.hashes, _RUN_BASE)
        back = powers(inverse(_RUN_BASE), len(self.starts) + 1)
        return scramble((self._sums[ends] - self._sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """First words of the runs of ``length`` words that lie inside one text."""
        starts = np.arange(len(self.starts))
        text_end = np.repeat(self.first[1:], np.diff(self.first))
        return starts[starts + length <= text_end]


def text_blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of consecutive texts as ``(index of the first text, bytes, offsets)``; a null text has no bytes.

    A block has about ``size`` bytes, or one longer text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, data[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at]
        at = upto


def word_blocks(texts: pa.Array | pa.ChunkedArray, lower: bool = False, size: int = BLOCK_BYTES) -> Iterator[tuple[int, Words]]:
    """The blocks of ``text_blocks`` as ``(index of the first text, Words)``."""
    for at, data, offsets in text_blocks(texts, size):
        yield at, Words(data, offsets, lower)
