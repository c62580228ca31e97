"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of fixed-length windows; the largest
response of each filter in a window feeds a softmax over the languages. A text of any length is
cut into windows from its start to its end, and its prediction is their mean. The network is
trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 16
AT_ONCE = 128
HELD = 4096  # windows, unless one text alone has more
LETTER = re.compile(r"[^\W\d_]")


@dataclass
class ByteNetwork:
    """``filters[w][j]`` holds what each byte at place ``j`` adds to the filters of the w-th width."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in each window, and where it begins."""
        best, where = [], []
        for table, width in zip(self.filters, WIDTHS, strict=True):
            span = windows.shape[1] - width + 1
            found = sum(table[j][windows[:, j : j + span]] for j in range(width))
            at = found.argmax(1)
            where.append(at)
            best.append(np.take_along_axis(found, at[:, None], 1)[:, 0])
        return np.hstack(best), np.hstack(where)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)


class FastNetwork:
    """The same predictions with one table look-up per pair of bytes instead of one per byte."""

    def __init__(self, net: ByteNetwork):
        self.net = net
        two, three, four = net.filters
        empty = np.zeros_like(two[0])
        self.head = np.hstack([(a[:, None] + b[None]).reshape(65536, -1) for a, b in ((two[0], two[1]), (three[0], three[1]), (four[0], four[1]))])
        self.tail = np.hstack([(a[:, None] + b[None]).reshape(65536, -1) for a, b in ((three[2], empty), (four[2], four[3]))])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        span, out = windows.shape[1] - 3, []
        for at in range(0, len(windows), AT_ONCE):
            some = windows[at : at + AT_ONCE]
            part = some[:, :-1].astype(np.int32) * 256 + some[:, 1:]
            found = self.head[part[:, :span]]
            found[:, :, FILTERS:] += self.tail[part[:, 2 : 2 + span]]
            out.append(found.max(1))
        return self.net.probabilities(np.concatenate(out))


def windows_of(raw: bytes) -> np.ndarray:
    """Windows over all bytes of a text; the last one ends with the text and may overlap the one before."""
    data = np.frombuffer(raw, np.uint8)
    if len(data) <= WINDOW:
        return np.pad(data, (0, WINDOW - len(data)), constant_values=32)[None]
    even = len(data) // WINDOW * WINDOW
    windows = data[:even].reshape(-1, WINDOW)
    return windows if even == len(data) else np.vstack([windows, data[-WINDOW:]])


def train(windows: np.ndarray, languages: list[str], epochs: int = 8, batch: int = 64, rate: float = 0.05, seed: int = 1) -> ByteNetwork:
    """Fit the network to windows and the language of each, by stochastic gradients with a step size per weight."""
    names, target = np.unique(languages, return_inverse=True)
    rng = np.random.default_rng(seed)
    net = ByteNetwork(names.tolist(), [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    seen = [np.full_like(t, 0.1) for t in (*net.filters, net.weights, net.bias)]

    def update(value: np.ndarray, past: np.ndarray, slope: np.ndarray) -> None:
        past += slope**2
        value -= rate * slope / np.sqrt(past)

    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            pooled, where = net.responses(windows[rows])
            error = net.probabilities(pooled)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = error @ net.weights.T
            update(net.weights, seen[-2], pooled.T @ error)
            update(net.bias, seen[-1], error.sum(0))
            for w, width in enumerate(WIDTHS):
                part, slope = slice(w * FILTERS, (w + 1) * FILTERS), np.zeros_like(net.filters[w])
                for j in range(width):  # only the bytes under the largest response learn
                    byte = np.take_along_axis(windows[rows], where[:, part] + j, 1)
                    np.add.at(slope[j], (byte, np.arange(FILTERS)[None]), back[:, part])
                update(net.filters[w], seen[w], slope)
    return net


def training_windows(docs: DataFrame, usable: Column, per_language: int, windows: int) -> tuple[np.ndarray, list[str]]:
    """Windows of a sample of labelled texts: about ``per_language`` texts of each language, chosen by a hash of their ids."""
    labelled = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = labelled.groupBy("lang").count().collect()  # one row per language
    if not counts:
        return np.zeros((0, WINDOW), np.uint8), []
    share = F.element_at(F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], per_language / r["count"])]), F.col("lang"))
    chosen = labelled.where(F.xxhash64("doc_id", F.lit(6)).cast("double") / 2.0**64 + 0.5 < share)
    starts = [(F.length("text") * (i / windows)).cast("int") + 1 for i in range(windows)]
    parts = chosen.select("lang", F.array_distinct(F.array(*[F.substring("text", s, F.lit(WINDOW)) for s in starts])).alias("parts"))
    rows = [(r["lang"], windows_of(p.encode())[0]) for r in parts.toLocalIterator() for p in r["parts"] if p.strip()]
    return np.array([w for _, w in rows]).reshape(-1, WINDOW), [lang for lang, _ in rows]


def identify_languages(docs: DataFrame, usable: Column | None = None, per_language: int = 800, windows: int = 4,
                       carry: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, lang_pred, score)`` and the columns ``carry`` for every row of ``docs``.

    The network learns from at most about ``per_language`` texts of each value of ``lang``, from
    ``windows`` places of each text, and only from rows where ``usable`` holds. ``lang_pred`` is one of
    those values and ``score`` its mean probability over the text. A text that is null or has no letter
    is ``und`` with score 0, and so is every text if no row has a language. Rows with equal or null ids
    are judged on their own.
    """
    data, languages = training_windows(docs, F.lit(True) if usable is None else usable, per_language, windows)
    net = train(data, languages) if languages else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fast = FastNetwork(net) if net else None
        for batch in batches:
            names, scores, held, owner = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows), [], []

            def judge() -> None:
                if held:
                    odds = fast.probabilities(np.vstack(held))
                    ends = np.cumsum([len(x) for x in held])
                    for i, start, end in zip(owner, [0, *ends], ends, strict=False):
                        mean = odds[start:end].mean(0)
                        names[i], scores[i] = net.languages[int(mean.argmax())], min(1.0, float(mean.max()))
                held.clear()
                owner.clear()

            for i, text in enumerate(pc.fill_null(batch.column(1), "").to_pylist() if fast else []):
                if LETTER.search(text):
                    held.append(windows_of(text.encode()))
                    owner.append(i)
                    if len(held) == AT_ONCE or sum(map(len, held)) > HELD:
                        judge()
            judge()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores), *batch.columns[2:]],
                                             ["doc_id", "lang_pred", "score", *carry])

    return docs.select("doc_id", "text", *carry).mapInArrow(predict, T.StructType([
        docs.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        *(docs.schema[c] for c in carry)]))
