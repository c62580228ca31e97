"""Removal of long passages that an earlier document already holds.

Seed and extend: every run of ``length`` consecutive words holds a winnowed
anchor, the 10-word sequence with the smallest hash in it, and the choice
depends on the words alone. So two documents that share such a run share its
anchor, and only anchors found in two or more documents can seed a repeat. Each
occurrence of a shared anchor extends both ways over all runs it anchors:

* occurrences with the same words all around are copies of one passage; every
  document but the first loses it whole, without any pairing of the copies;
* where the surroundings differ, one occurrence of each surrounding is extended
  run by run, and each run belongs to the first document that holds it.

Repeats that touch or overlap merge into maximal ones when the words are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.tables import stored
from bazaar.llm.words import Words, word_blocks

ANCHOR_WORDS = 10


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values the position of its smallest, the leftmost of equal ones."""
    best, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        span += step
    return best


def anchored_runs(words: Words, length: int) -> dict[str, np.ndarray]:
    """Maximal sequences of windows with the same anchor: first window, number of windows, two hashes."""
    starts = words.windows(length)
    if not len(starts):
        return {k: np.zeros(0, np.int64) for k in ("start", "windows", "anchor", "around", "text")}
    size = min(ANCHOR_WORDS, length)
    grams = np.arange(len(words.starts) - size + 1)
    grams = words.runs(grams, grams + size)
    anchor = leftmost_minima(grams, length - size + 1)[starts]
    text = np.searchsorted(words.first, starts, side="right") - 1
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    last = np.r_[new[1:], len(starts)] - 1
    return {"start": starts[new] - words.first[text[new]], "windows": last - new + 1,
            "anchor": grams[anchor[new]].view(np.int64),
            "around": words.runs(starts[new], starts[last] + length).view(np.int64), "text": text[new]}


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` without the words covered by a run of ``length`` words that also starts in a document of smaller id.

    Returns the columns of ``docs`` with ``n_words`` (before) and ``n_removed``; input columns of
    those two names are replaced. A text that loses nothing stays as it is, byte for byte, and the
    others keep the line breaks and indentation of what remains (see ``text_without``). Runs are
    compared as they stand in the input. A null text becomes an empty one. A row without ``doc_id`` is left whole and takes nothing from
    others; rows that repeat a ``doc_id`` keep what only they share.
    """
    docs = docs.drop("n_words", "n_removed", "text_id")
    id_type = docs.schema["doc_id"].dataType
    key = ["doc_id", "text_id"]  # tells apart the texts that share an id
    docs = docs.withColumn("text_id", F.hash("text"))
    keyed = docs.where("doc_id IS NOT NULL").select(*key, "text")

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_blocks(batch.column(2)):
                found = anchored_runs(words, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["anchor"]), pa.array(found["around"]), *(batch.column(i).take(pa.array(found["text"] + at)) for i in (0, 1)),
                     pa.array(found["start"].astype(np.int32)), pa.array(found["windows"].astype(np.int32))],
                    ["anchor", "around", *key, "start", "windows"])

    occurrences = stored(keyed.mapInArrow(seeds, T.StructType([
        T.StructField("anchor", T.LongType()), T.StructField("around", T.LongType()), T.StructField("doc_id", id_type),
        T.StructField("text_id", T.IntegerType()), T.StructField("start", T.IntegerType()), T.StructField("windows", T.IntegerType())])), "anchors")
    shared = occurrences.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    # Read back from a table, the anchors leave Spark free to split the occurrences of a very common one.
    shared = stored(shared.where("low < high").select("anchor"), "anchors")
    occurrences = stored(occurrences.join(shared, "anchor"), "seeds")

    passages = occurrences.groupBy("anchor", "around").agg(
        F.min(F.struct(*key, "start", "windows")).alias("at")).select("anchor", "around", "at.*")
    varied = passages.groupBy("anchor").agg(F.min("around").alias("low"), F.max("around").alias("high"))
    passages = stored(passages.join(varied.select("anchor", (F.col("low") < F.col("high")).alias("varied")), "anchor"),
                      "passages")
    owned = stored(_first_holders(keyed, passages.where("varied"), length, id_type), "runs")

    first = F.col("first.doc_id")
    covers = (occurrences.join(passages.select("anchor", "around", F.struct("doc_id").alias("first")), ["anchor", "around"]))
    copies = covers.where(F.col("doc_id") > first).select(*key, "start", (F.col("windows") + (length - 1)).alias("size"))
    parts = (covers.where(F.col("doc_id") == first).select("anchor", "around", *key, "start")
             .join(owned, ["anchor", "around"])
             .select(*key, (F.col("start") + F.col("shift")).alias("start"), "size"))
    cuts = copies.union(parts).groupBy(key).agg(F.collect_list(F.struct("start", "size")).alias("_cuts"))
    like = docs.drop("text_id")
    return _without(docs.join(cuts, key, "left").select(*like.columns, "_cuts"), like)


def _first_holders(keyed: DataFrame, passages: DataFrame, length: int, id_type: T.DataType) -> DataFrame:
    """For each surrounding of an anchor the runs in it that an earlier document holds: shift and size in words."""
    wanted = passages.groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("anchor", "around", "start", "windows")).alias("spans"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            for at, words in word_blocks(batch.column(1)):
                here = spans.slice(at, len(words.first) - 1)
                row = np.repeat(np.arange(len(here)), np.asarray(here.value_lengths()))
                anchor, around, start, windows = (np.asarray(x) for x in here.flatten().flatten())
                start = start + words.first[row]
                each = np.repeat(np.arange(len(row)), windows)
                shift = np.arange(len(each)) - np.repeat(np.cumsum(windows) - windows, windows)
                begin = start[each] + shift
                inside = begin + length <= words.first[row[each] + 1]
                each, shift, begin = each[inside], shift[inside], begin[inside]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[each]), pa.array(around[each]), batch.column(0).take(pa.array(row[each] + at)),
                     pa.array(shift.astype(np.int32)), pa.array(words.runs(begin, begin + length).view(np.int64))],
                    ["anchor", "around", "doc_id", "shift", "run"])

    runs = keyed.join(wanted, ["doc_id", "text_id"]).select("doc_id", "text", "spans").mapInArrow(extend, T.StructType([
        T.StructField("anchor", T.LongType()), T.StructField("around", T.LongType()), T.StructField("doc_id", id_type),
        T.StructField("shift", T.IntegerType()), T.StructField("run", T.LongType())]))
    runs = stored(runs, "runs")
    holder = runs.groupBy("anchor", "run").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"))
    return (runs.join(holder.where("holder < last").drop("last"), ["anchor", "run"]).where("doc_id > holder")
            .select("anchor", "around", "shift", F.lit(length).alias("size")).distinct())


def text_without(raw: bytes, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> bytes:
    """``raw`` without the words marked in ``gone``; ``starts`` and ``ends`` are the byte positions of all its words.

    Of the white space before and after a cut the part with more line breaks stays, the first of equal
    ones; at an edge of the text it is the outer part. A text that loses all words is empty.
    """
    if gone.all():
        return b""
    change = np.diff(np.r_[False, gone, False].astype(np.int8))
    parts, at = [], 0
    for first, last in zip(np.flatnonzero(change > 0), np.flatnonzero(change < 0) - 1, strict=True):
        before = raw[ends[first - 1] if first else 0 : starts[first]]
        after = raw[ends[last] : starts[last + 1] if last + 1 < len(gone) else len(raw)]
        if first and (last + 1 == len(gone) or after.count(b"\n") > before.count(b"\n")):
            parts.append(raw[at : starts[first] - len(before)])
            at = ends[last]
        else:
            parts.append(raw[at : starts[first]])
            at = ends[last] + len(after)
    return b"".join([*parts, raw[at:]])


def _without(docs: DataFrame, like: DataFrame) -> DataFrame:
    """Cut the words in ``_cuts`` (pairs of first word and number of words) out of each text."""
    names = like.columns
    where = [n.lower() for n in names].index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = batch.column(len(names))
            texts, n_words, n_removed = [], [], []
            for at, words in word_blocks(batch.column(where)):
                raw = words.data.tobytes()
                here = cuts.slice(at, len(words.first) - 1)
                row = np.repeat(np.arange(len(here)), np.asarray(here.value_lengths().fill_null(0)))
                start, size = (np.asarray(x) for x in here.flatten().flatten())
                begin = np.minimum(start + words.first[row], words.first[row + 1])
                end = np.minimum(begin + size, words.first[row + 1])
                depth = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(depth, begin, 1)
                np.add.at(depth, end, -1)
                gone = np.cumsum(depth)[:-1] > 0
                removed = np.r_[0, np.cumsum(gone)]
                n_words.append(np.diff(words.first))
                n_removed.append(removed[words.first[1:]] - removed[words.first[:-1]])
                for i in range(len(here)):
                    text = raw[words.offsets[i] : words.offsets[i + 1]]
                    if n_removed[-1][i]:
                        own = slice(words.first[i], words.first[i + 1])
                        text = text_without(text, words.starts[own] - words.offsets[i], words.ends[own] - words.offsets[i], gone[own])
                    texts.append(text)
            columns = [batch.column(i) for i in range(len(names))]
            columns[where] = pa.array(texts, pa.binary()).cast(batch.schema.field(where).type)
            counts = [pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64()) for x in (n_words, n_removed)]
            yield pa.RecordBatch.from_arrays([*columns, *counts], [*names, "n_words", "n_removed"])

    return docs.mapInArrow(cut, T.StructType([
        *like.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))
