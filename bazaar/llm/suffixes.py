"""Removal of long strings of bytes that an earlier document already holds, by a sorted array of suffixes.

Sorting the suffix at every byte would multiply the corpus by fifty, so suffixes are taken where the text
itself says so: every window of ``length`` bytes holds an anchor, the 16-byte sequence with the smallest hash
in it. Windows in a row with the same anchor make a stretch, and equal windows lie in stretches with equal anchors.

* A text that an earlier document has in full is left out at once.
* Stretches that are equal throughout are copies; every document but the first loses them whole.
* Where stretches with one anchor differ, their suffixes from the anchor on (and what stands before it, read
  backwards) are sorted. Tasks sort their own ones and exchange them as front-coded runs: how much a string shares with
  the one before it, and the rest. A loser tree merges the runs; it keeps what each string shares with the last
  one out, so no byte is compared twice. In the merged order the longest match of a suffix is next to it, which
  bounds the windows that can have an equal one, and those belong to the first document that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.tables import perhaps_in, stored
from bazaar.llm.words import byte_hashes, scramble, text_blocks

GRAM = 16
SLICE = 1 << 18  # bytes whose hashes fit in a processor's cache
RUN = 1 << 18
MERGED = 1 << 15
CROWD = 1 << 12


def stretches_of(data: np.ndarray, offsets: np.ndarray, length: int, only_anchors: bool = False) -> dict[str, np.ndarray]:
    """The stretches of a block of texts: text, first window, number of windows, place of the anchor in the first one, two hashes.

    ``anchor`` is the hash of the anchor and ``bytes_id`` that of the whole stretch. With ``only_anchors`` there are just ``text`` and
    ``anchor``.
    """
    size = min(GRAM, length)
    width, found = length - size + 1, []
    mask = np.uint64(2 * SLICE - 1)
    for at in range(0, max(len(data) - length + 1, 0), SLICE):
        stop = min(at + SLICE, len(data) - length + 1)
        raw = np.append(data[at : stop + length - 1], np.zeros(GRAM, np.uint8)).tobytes()
        low, high = (np.ndarray((stop - at + width - 1,), "<u8", raw, i, (1,)) for i in (0, 8))
        low, high = low & np.uint64((1 << 8 * min(size, 8)) - 1), high & np.uint64((1 << 8 * max(size - 8, 0)) - 1)
        grams = scramble(low * np.uint64(0x9E3779B97F4A7C15) + high * np.uint64(0xC2B2AE3D27D4EB4F))
        # The hash in front and the place behind: the smallest value is the leftmost of equal anchors.
        least, span = grams & ~mask | np.arange(len(grams), dtype=np.uint64), 1
        while span < width:
            step = min(span, width - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        new = np.ones(stop - at + 1, bool)
        np.not_equal(least[1:], least[:-1], out=new[1:-1])
        ends = np.r_[offsets, offsets[1:] - length + 1] - at
        new[ends[(ends > 0) & (ends < stop - at)]] = True
        edges = np.flatnonzero(new)
        start, windows = edges[:-1], np.diff(edges)
        text = np.searchsorted(offsets, start + at, side="right") - 1
        inside = start + at + length <= offsets[text + 1]
        start, windows, text = start[inside], windows[inside], text[inside]
        anchor = (least[start] & mask).astype(np.int64)
        columns = {"text": text, "anchor": grams[anchor].view(np.int64)}
        if not only_anchors:
            columns |= {"start": start + at - offsets[text], "windows": windows, "place": anchor - start,
                        "bytes_id": byte_hashes(data[at : stop + length - 1], start, start + windows + length - 1).view(np.int64)}
        found.append(columns)
    if not found:
        return dict.fromkeys(("text", "anchor", "start", "windows", "place", "bytes_id"), np.zeros(0, np.int64))
    return {name: np.concatenate([columns[name] for columns in found]) for name in found[0]}


def front_coded(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Sorted strings as what each shares with the one before it, the length of its rest, and all rests."""
    sizes = np.array([len(s) for s in strings])
    table = np.frombuffer(b"".join(s.ljust(sizes.max(), b"\0") for s in strings), np.uint8).reshape(len(strings), -1)
    differ = np.hstack([table[1:] != table[:-1], np.ones((len(table) - 1, 1), bool)])
    shared = np.r_[0, np.minimum(differ.argmax(1), np.minimum(sizes[1:], sizes[:-1]))]
    return shared, sizes - shared, b"".join(s[n:] for s, n in zip(strings, shared.tolist(), strict=True))


def run_strings(shared: list[int], rests: list[int], raw: bytes) -> Iterator[tuple[int, bytes]]:
    """The strings of a front-coded run, each with what it shares with the one before."""
    last, at = b"", 0
    for same, size in zip(shared, rests, strict=True):
        last, at = last[:same] + raw[at : at + size], at + size
        yield same, last


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """The strings of sorted runs in one order, as ``(run, bytes shared with the string before, string)``.

    A loser tree: each inner node holds the run that lost there, and ``same`` what its string shares with the
    winner. Of two strings the one that shares more with the last one out comes first; only with equal
    shares are bytes compared, from the first unknown one on.
    """
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    heads: list[bytes | None] = [None] * leaves
    same = [0] * leaves
    for run, strings in enumerate(runs):
        same[run], heads[run] = next(strings, (0, None))

    def first(a: int, b: int) -> bool:
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return y is None
        n = same[a]
        if n != same[b]:
            return n > same[b]
        end = min(len(x), len(y))
        while n < end and x[n] == y[n]:
            n += 1
        ahead = n == len(x) or n < len(y) and x[n] < y[n]
        same[b if ahead else a] = n
        return ahead

    losers, winners = [0] * leaves, [*([0] * leaves), *range(leaves)]
    for node in range(leaves - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if first(a, b) else (b, a)
    winner = winners[1]
    while heads[winner] is not None:
        yield winner, same[winner], heads[winner]
        same[winner], heads[winner] = next(runs[winner], (0, None))
        node = (winner + leaves) // 2
        while node:
            if first(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def windows_in(strings: list[bytes], low: np.ndarray, high: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows ``low`` up to ``high`` of each string: the string, the window's place in it and a hash."""
    sizes = np.maximum(high - low, 0)
    of = np.repeat(np.arange(len(strings)), sizes)
    shift = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)
    begins = np.cumsum([0, *map(len, strings)])[of] + shift
    return of, shift, byte_hashes(np.frombuffer(b"".join(strings), np.uint8), begins, begins + length).view(np.int64)


def sorted_runs(stretches: DataFrame, parts: int) -> DataFrame:
    """The suffixes of each task as front-coded runs, one for each of ``parts`` groups of anchors."""
    id_type = stretches.schema["doc_id"].dataType
    names = ["part", "shared", "rests", "raw", "rights", "bytes_ids", "doc_ids"]

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def runs() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).combine_chunks()
            part = rows["anchor"].to_numpy() % parts
            places = rows["place"].to_pylist()
            strings = [s[p:] + s[:p][::-1] for s, p in zip(rows["bytes"].to_pylist(), places, strict=True)]
            order = np.array(sorted(range(len(strings)), key=strings.__getitem__))
            for number in np.unique(part):
                own = order[part[order] == number]
                shared, rests, raw = front_coded([strings[i] for i in own])
                rights = [len(strings[i]) - places[i] for i in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), *(pa.array([x], pa.list_(pa.int16())) for x in (shared, rests)), pa.array([raw], pa.large_binary()).cast(pa.binary()),
                     pa.array([rights], pa.list_(pa.int16())), *(pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), rows[c].take(pa.array(own)).combine_chunks())
                                                                 for c in ("bytes_id", "doc_id"))], names)
            held.clear()

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= RUN:
                yield from runs()
        if held:
            yield from runs()

    shorts = T.ArrayType(T.ShortType())
    kinds = [T.LongType(), shorts, shorts, T.BinaryType(), shorts, T.ArrayType(T.LongType()), T.ArrayType(id_type)]
    return stretches.select("anchor", "place", "bytes_id", "doc_id", "bytes").mapInArrow(
        sort, T.StructType([T.StructField(n, k) for n, k in zip(names, kinds, strict=True)]))


def merged_holders(runs: DataFrame, length: int) -> DataFrame:
    """``(bytes_id, shift, size)``: the parts of stretches that a stretch of an earlier document holds."""
    size = min(GRAM, length)

    def merge(rows: pa.Table) -> pa.Table:
        columns = [rows[c].to_pylist() for c in ("shared", "rests", "raw")]
        strings, run, shared = [], [], []
        for number, same, string in merge_runs([run_strings(*run) for run in zip(*columns, strict=True)]):
            strings.append(string)
            run.append(number)
            shared.append(same)
        taken = np.argsort(np.argsort(run, kind="stable"), kind="stable")  # each run comes out in its own order
        right, bytes_id, ids = (rows[c].combine_chunks().flatten() for c in ("rights", "bytes_ids", "doc_ids"))
        right = np.asarray(right).astype(np.int64)[taken]
        rank = np.asarray(pc.rank(ids, tiebreaker="dense")).astype(np.int64)[taken]

        # The best match of a suffix is one of its neighbours, and no equal window reaches beyond it.
        match = np.maximum(shared, np.r_[shared[1:], 0])
        match = np.where(match >= size, np.minimum(match, right), 0)
        whole = [s[r:][::-1] + s[:r] for s, r in zip(strings, right.tolist(), strict=True)]
        sizes = np.array([len(s) for s in whole])
        of, shift, window = windows_in(whole, np.zeros(len(whole), np.int64), np.minimum(sizes, sizes - right + match) - length + 1, length)
        order = np.lexsort((rank[of], window))
        of, shift, window = of[order], shift[order], window[order]
        first = np.flatnonzero(np.r_[True, window[1:] != window[:-1]]) if len(window) else np.zeros(0, np.int64)
        held = rank[of] > np.repeat(rank[of[first]], np.diff(np.r_[first, len(window)]))
        order = np.lexsort((shift[held], of[held]))
        of, shift = of[held][order], shift[held][order]
        new = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (shift[1:] != shift[:-1] + 1)]) if len(of) else np.zeros(0, np.int64)
        return pa.table([bytes_id.take(pa.array(taken[of[new]])), pa.array(shift[new].astype(np.int32)),
                         pa.array((np.diff(np.r_[new, len(of)]) + length - 1).astype(np.int32))], ["bytes_id", "shift", "size"])

    return runs.groupBy("part").applyInArrow(merge, "bytes_id long, shift int, size int")


def crowded_holders(stretches: DataFrame, length: int) -> DataFrame:
    """The same as ``merged_holders`` for anchors with too many different stretches for one task: each window is a row."""
    id_type = stretches.schema["doc_id"].dataType

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = batch.column(2).to_pylist()
            of, shift, window = windows_in(strings, np.zeros(len(strings), np.int64), np.array([len(s) for s in strings], np.int64) - length + 1, length)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of)), batch.column(1).take(pa.array(of)), pa.array(shift.astype(np.int32)), pa.array(window)],
                                             ["bytes_id", "doc_id", "shift", "window"])

    rows = stored(stretches.select("bytes_id", "doc_id", "bytes").mapInArrow(windows, T.StructType(
        [T.StructField("bytes_id", T.LongType()), T.StructField("doc_id", id_type), T.StructField("shift", T.IntegerType()), T.StructField("window", T.LongType())])), "windows")
    holders = rows.groupBy("window").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("holder < last")
    return rows.join(holders, "window").where("doc_id > holder").select("bytes_id", "shift", F.lit(length).alias("size"))


def spans_of(texts: pa.Array, spans: pa.Array, length: int) -> Iterator[tuple[np.ndarray, pa.StructArray, pa.Array]]:
    """The bytes of the ``spans`` of each text: the text, the span and its bytes, in few large blocks."""
    for at, data, offsets in text_blocks(texts):
        here = spans.slice(at, len(offsets) - 1)
        row = np.repeat(np.arange(len(here)), np.asarray(here.value_lengths()))
        found = here.flatten()
        start = np.asarray(found.field("start")) + offsets[row]
        raw = data.tobytes()
        parts = [raw[s:e] for s, e in zip(start.tolist(), (start + np.asarray(found.field("windows")) + length - 1).tolist(), strict=True)]
        yield row + at, found, pa.array(parts, pa.binary())


def stretch_bytes(keyed: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` stretches with their ``bytes``."""
    columns = ["anchor", "bytes_id", "place", "crowded"]
    spans = wanted.groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("start", "windows", *columns)).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found, parts in spans_of(batch.column(1), batch.column(2), length):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *(found.field(c) for c in columns), parts], ["doc_id", *columns, "bytes"])

    return perhaps_in(keyed, spans, "doc_id").join(spans, ["doc_id", "text_id"]).select("doc_id", "text", "spans").mapInArrow(cut, T.StructType([
        keyed.schema["doc_id"], *(wanted.schema[c] for c in columns), T.StructField("bytes", T.BinaryType())]))


def whole_copies(keyed: DataFrame, length: int) -> DataFrame:
    """``(doc_id, text_id, size)`` of the texts of at least ``length`` bytes that an earlier document has in full."""
    texts = stored(keyed.select("doc_id", "text_id", F.octet_length("text").alias("size"), F.unhex(F.sha2("text", 256)).alias("digest"))
                   .where(F.col("size") >= length), "texts")
    holders = texts.groupBy("digest").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("holder < last")
    return texts.join(holders, "digest").where("doc_id > holder").select("doc_id", "text_id", "size")


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` without the bytes covered by a string of ``length`` bytes that also starts in a document of smaller id.

    Returns the columns of ``docs`` with ``n_bytes`` (of the UTF-8 text), ``n_removed``, ``spans`` (the removed
    runs, as structs of ``start`` and ``size`` in bytes) and ``kept``, the bytes that remain, which may begin or end inside a
    character; input columns of those names are replaced. Strings are compared as they stand in the input and never
    reach over the end of a text. A null text is an empty one. A row without ``doc_id`` is left whole and takes nothing from
    others; rows that repeat a ``doc_id`` keep what only they share.
    """
    docs = docs.drop("n_bytes", "n_removed", "spans", "kept", "text_id").withColumn("text_id", F.hash("text"))
    id_type = docs.schema["doc_id"].dataType
    key = ["doc_id", "text_id"]
    keyed = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(*key, "text")
    copied = stored(whole_copies(keyed, length), "copies")
    keyed = perhaps_in(keyed, copied, *key, rest=True).union(perhaps_in(keyed, copied, *key).join(copied, key, "left_anti"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column(2)):
                found = stretches_of(data, offsets, length)
                row = pa.array(found["text"] + at)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).take(row) for i in (0, 1)), *(pa.array(found[c]) for c in ("anchor", "bytes_id")),
                     pa.array(found["start"].astype(np.int32)), *(pa.array(found[c].astype(np.int16)) for c in ("windows", "place"))],
                    ["doc_id", "text_id", "anchor", "bytes_id", "start", "windows", "place"])

    every = keyed.mapInArrow(stretches, T.StructType([T.StructField("doc_id", id_type), T.StructField("text_id", T.IntegerType()), *(T.StructField(n, k) for n, k in (
        ("anchor", T.LongType()), ("bytes_id", T.LongType()), ("start", T.IntegerType()), ("windows", T.ShortType()), ("place", T.ShortType())))]))

    def anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column(1)):
                found = stretches_of(data, offsets, length, only_anchors=True)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(found["text"] + at)), pa.array(found["anchor"])], ["doc_id", "anchor"])

    # Most anchors are in one document only, so the stretches around them are never hashed for this.
    anchors = keyed.select("doc_id", "text").mapInArrow(anchors_of, T.StructType([T.StructField("doc_id", id_type), T.StructField("anchor", T.LongType())]))
    anchors = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    anchors = stored(anchors.where("low < high").select("anchor"), "anchors")
    found = stored(perhaps_in(every, anchors, "anchor").join(anchors, "anchor"), "stretches")

    first = found.groupBy("anchor", "bytes_id").agg(F.min(F.struct("doc_id", "text_id", "start", "windows", "place")).alias("first"))
    first = stored(first.select("anchor", "bytes_id", "first.*"), "first")
    varied = stored(first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "varied")
    wanted = first.join(varied, "anchor").withColumn("crowded", F.col("n") > CROWD)
    strings = stored(stretch_bytes(keyed, wanted, length), "strings")
    parts = max(1, -(-strings.count() // MERGED))
    held = stored(merged_holders(sorted_runs(strings.where("NOT crowded"), parts), length).union(crowded_holders(strings.where("crowded"), length)), "held")

    holder = F.col("holder")
    covers = found.join(first.select("bytes_id", F.col("doc_id").alias("holder")), "bytes_id")
    copies = covers.where(F.col("doc_id") > holder).select("doc_id", "text_id", "start", (F.col("windows") + (length - 1)).cast("int").alias("size"))
    own = covers.where(F.col("doc_id") == holder).join(held, "bytes_id").select("doc_id", "text_id", (F.col("start") + F.col("shift")).alias("start"), "size")
    cuts = copies.union(own).union(copied.select(*key, F.lit(0).alias("start"), "size"))
    cuts = stored(cuts.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("_cuts")), "cuts")
    columns = [*docs.drop("text_id").columns, "_cuts"]
    whole = perhaps_in(docs, cuts, *key, rest=True).withColumn("_cuts", F.lit(None).cast(cuts.schema["_cuts"].dataType))
    return without_bytes(whole.select(columns).union(perhaps_in(docs, cuts, *key).join(cuts, key, "left").select(columns)))


def without_bytes(docs: DataFrame) -> DataFrame:
    """Cut the sorted runs of bytes in ``_cuts`` out of each text."""
    names = [c for c in docs.columns if c != "_cuts"]
    text = [c.lower() for c in names].index("text")
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("size", T.LongType())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes, n_removed, spans, kept = [], [], [], []
            for i in range(batch.num_rows):
                raw = (batch.column(text)[i].as_py() or "").encode()
                cuts = batch.column(len(names)).slice(i, 1).flatten()
                start, size = (np.asarray(x).astype(np.int64) for x in cuts.flatten())
                reach = np.maximum.accumulate(start + size) if len(start) else start
                new = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]]) if len(start) else np.zeros(0, np.int64)
                begins, ends = start[new], reach[np.r_[new[1:], len(start)] - 1] if len(start) else start
                n_bytes.append(len(raw))
                n_removed.append(int((ends - begins).sum()))
                spans.append([{"start": b, "size": e - b} for b, e in zip(begins.tolist(), ends.tolist(), strict=True)])
                kept.append(b"".join(raw[b:e] for b, e in zip([0, *ends.tolist()], [*begins.tolist(), len(raw)], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())]))), pa.array(kept, pa.binary())],
                [*names, "n_bytes", "n_removed", "spans", "kept"])

    return docs.select(*names, "_cuts").mapInArrow(cut, T.StructType([
        *(docs.schema[c] for c in names), T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("spans", span), T.StructField("kept", T.BinaryType())]))
