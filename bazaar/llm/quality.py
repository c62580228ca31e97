"""Quality rules whose cutoffs are certified not to reject good documents.

Each rule rejects a document if a share (of symbols, capitals, repeated lines or repeated
words) exceeds a cutoff, which is the same for all rules. Documents labelled good decide how
strict it may be in each stratum: from the loosest on, a cutoff is certified while an exact
binomial test shows that all rules together reject at most ``risk`` of the good documents, and
the first failure ends the sequence, which needs no correction for the number of cutoffs. The
error probability is divided by the number of strata. Without enough labels (217 at a risk of 2%
and an error of 5% over four strata) nothing is certified, and the rules reject nothing there.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.tables import stored
from bazaar.llm.words import Words, scramble, word_blocks

CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")

_CLASS = {name: np.isin(np.arange(256), list(found)) for name, found in {
    "symbol": b"#*$%&|<>", "capital": bytes(range(65, 91)), "inner": bytes(range(128, 192))}.items()}


def text_counts(words: Words) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text of a block."""
    data, offsets, n = words.data, words.offsets, len(words.offsets) - 1

    def per_text(found: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(found)][offsets])

    of_word = np.repeat(np.arange(n), np.diff(words.first))
    size = np.r_[0, np.cumsum(~_CLASS["inner"][data])]

    # Lines with a word; a hash with the text's number in it tells equal lines of one text.
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.r_[offsets[:-1], breaks + 1])
    of_line = np.searchsorted(np.sort(np.r_[offsets[:-1], breaks + 1]), words.starts, side="right") - 1
    filled = np.unique(of_line)
    begin = starts[filled]
    text = np.searchsorted(offsets, begin, side="right") - 1
    stop = np.minimum(np.r_[breaks, len(data)][np.searchsorted(breaks, begin)], offsets[text + 1])
    lines = words.byte_runs(begin, stop) ^ scramble(text.astype(np.uint64) + np.uint64(1))
    unique = np.unique(lines, return_index=True)[1]
    n_lines = np.bincount(text, minlength=n)

    # Words in a three-word window that its text has twice or more.
    windows = words.windows(3)
    runs = words.runs(windows, windows + 3) ^ scramble(of_word[windows].astype(np.uint64) + np.uint64(1))
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    twice = np.zeros(len(words.starts) + 3, bool)
    for i in range(3):
        twice[windows[times[which] > 1] + i] = True
    return {"n_words": np.diff(words.first), "word_chars": np.bincount(of_word, size[words.ends] - size[words.starts], n),
            "n_symbols": per_text(_CLASS["symbol"][data]), "n_dup_lines": n_lines - np.bincount(text[unique], minlength=n),
            "n_repeat_words": np.bincount(of_word, twice[: len(words.starts)], n), "n_capitals": per_text(_CLASS["capital"][data]),
            "n_lines": n_lines}


def count_texts(docs: DataFrame, *keys: str) -> DataFrame:
    """The columns ``keys`` of ``docs`` with the counts of each row's text; a null text has none of anything."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_blocks(batch.column(len(keys))):
                found = text_counts(words)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(at, len(words.first) - 1) for i in range(len(keys))),
                     *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], [*keys, *COUNTS])

    return docs.select(*keys, "text").mapInArrow(count, T.StructType(
        [*(docs.schema[k] for k in keys), *(T.StructField(c, T.LongType()) for c in COUNTS)]))


def largest_share() -> Column:
    """The largest of the shares that the rules look at, between 0 and 1."""
    pairs = (("n_symbols", "n_words"), ("n_capitals", "word_chars"), ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words"))
    return F.greatest(*(F.when(F.col(of) > 0, F.least(F.lit(1.0), F.col(part) / F.col(of))).otherwise(0.0) for part, of in pairs))


def binomial_tail(k: int, n: int, p: float) -> float:
    """The probability of at most ``k`` successes in ``n`` trials."""
    return min(1.0, sum(exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p)) for i in range(k + 1)))


def certified_cutoffs(good: DataFrame, risk: float, error: float) -> DataFrame:
    """``(stratum, cutoff)`` from documents labelled good, one row per stratum; null where none is certified."""
    level = error / max(1, good.select("stratum").distinct().count())
    rejected = [F.sum((F.col("share") > cutoff).cast("long")) for cutoff in CUTOFFS]
    counts = good.withColumn("share", largest_share()).groupBy("stratum").agg(F.count("*").alias("n"), F.array(*rejected).alias("rejected"))

    def certify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[float | None] = []
            for n, rejected in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                strictest = None
                for cutoff, k in zip(CUTOFFS, rejected, strict=True):
                    if k > risk * n or binomial_tail(k, n, risk) > level:
                        break
                    strictest = cutoff
                found.append(strictest)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["stratum", "cutoff"])

    return counts.mapInArrow(certify, T.StructType([good.schema["stratum"], T.StructField("cutoff", T.DoubleType())]))


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """The counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``base_failed`` marks texts under 50 words and those with more than half of their words in
    repeated three-word windows. ``kept`` is false for them and for documents over the certified cutoff
    of their ``stratum`` (null is one). ``labels`` has ``(doc_id, quality)``; quality 1 means good.
    All labelled documents together certify the cutoffs, which are fixed beforehand. Null labels and
    null ids are left out of that; a null text has 0 words and fails.
    """
    texts = stored(count_texts(docs.withColumn("stratum", F.col(stratum).cast("string")), "doc_id", "stratum").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))), "counts")
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = stored(certified_cutoffs(texts.where("NOT base_failed").join(good, "doc_id"), risk, error), "cutoffs").alias("c")
    bad = F.coalesce(largest_share() > F.col("c.cutoff"), F.lit(False))
    return texts.alias("t").join(cutoffs, F.col("t.stratum").eqNullSafe(F.col("c.stratum")), "left").select(
        "doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & ~bad).alias("kept"))
