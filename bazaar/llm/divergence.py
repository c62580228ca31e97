"""How the sources of each language differ in their vocabulary.

Chunk factorization: the distinct white-space separated chunks of a block of documents are split into terms once, not
once for each place they stand in, and their terms then take those places. A document lies in one block with all its chunks, so
each block counts exactly how many documents hold a term, in whatever chunks (``word`` and ``word,``), and the counts of blocks add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.tables import stored
from bazaar.llm.words import Words, word_blocks

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NO_TERM = np.arange(256) < 128
NO_TERM[97:123] = False
SCALE, SMOOTHING = 1_000_000_000, 5
TILE = 256
PART = 1 << 18
BLOCK = 8 << 20


def strings_of(words: Words) -> pa.DictionaryArray:
    """The words of a block as strings."""
    # Words and the gaps between them as one array over the bytes of the block; the words are every second item.
    edges = np.append(np.stack([words.starts, words.ends], 1).ravel(), len(words.data))
    pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(words.data)))
    return pieces.take(pa.array(np.arange(0, len(edges) - 1, 2))).dictionary_encode()


def block_terms(words: Words, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each group of texts in a block: the term, a text of the group, its occurrences and its texts."""
    chunks = strings_of(words)
    _, offsets, data = chunks.dictionary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(chunks.dictionary) + 1]
    parts = Words(LOWER[np.frombuffer(data, np.uint8)[: offsets[-1]]], offsets, space=NO_TERM)
    terms = strings_of(parts)

    # Each place of a chunk becomes one for each of its terms.
    chunk = np.asarray(chunks.indices)
    times = np.diff(parts.first)[chunk]
    part = np.arange(times.sum()) + np.repeat(parts.first[chunk] - np.cumsum(times) + times, times)
    order = np.argsort(group, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    bits = len(order).bit_length()
    places = np.asarray(terms.indices).astype(np.int64)[part] << bits | np.repeat(np.repeat(rank, np.diff(words.first)), times)
    places.sort()

    held = np.flatnonzero(np.diff(places, prepend=-1))  # the first place of each term in each text
    term, text = places[held] >> bits, order[places[held] & ((1 << bits) - 1)]
    new = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(group[text], prepend=-1) != 0))
    return (terms.dictionary.take(pa.array(term[new])), text[new], np.diff(np.append(held[new], len(places))), np.diff(np.append(new, len(held))))


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each term and documents with it."""
    names = ["lang", "source", "term", "n", "docs"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_blocks(batch.column(2), size=BLOCK):
                lang, source = (batch.column(i).slice(at, len(words.first) - 1).dictionary_encode() for i in (0, 1))
                group = np.asarray(lang.indices).astype(np.int64) * len(source.dictionary) + np.asarray(source.indices)
                term, text, n, texts = block_terms(words, group)
                yield pa.RecordBatch.from_arrays([*(c.dictionary.take(c.indices.take(pa.array(text))) for c in (lang, source)),
                                                  term.cast(pa.string()), pa.array(n), pa.array(texts)], names)

    kinds = [T.StringType()] * 3 + [T.LongType()] * 2
    found = docs.select("lang", "source", "text").mapInArrow(count, T.StructType([T.StructField(n, k) for n, k in zip(names, kinds, strict=True)]))
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def scaled_share(n: Column, total: Column) -> Column:
    """The share of ``n`` in ``total`` in units of 1 / ``SCALE``, smoothed, rounded down and at least 1; exact at any size."""
    wide = "decimal(38,0)"
    part = (F.lit(SCALE).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(20,0)")).cast(wide)
    return F.lit(1) + F.call_function("div", part, total.cast(wide))


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the summed differences of the shares of each two sources of a language.

    ``shares`` has ``(lang, source, term, p)`` for terms that the source holds and ``groups`` has ``(lang, source,
    terms, rest)`` with the number of kept terms and the share of a term that the source lacks. Terms are dealt out to
    tasks, and sources in tiles, so that a task holds a bounded table; differences are added up over the tasks.
    """
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("kept")).select(
        "lang", F.ceil(F.col("sources") / TILE).cast("int").alias("tiles"),
        F.greatest(F.lit(1), F.ceil(F.col("kept") * F.least("sources", F.lit(2 * TILE)) / PART)).cast("int").alias("parts"))
    groups = groups.join(sizes, "lang").withColumn("tile", F.pmod(F.xxhash64("source"), F.col("tiles")).cast("int"))
    held = shares.join(groups, ["lang", "source"]).withColumn("part", F.pmod(F.xxhash64("term"), F.col("parts")).cast("int"))
    every = groups.withColumn("term", F.lit(None).cast("string")).withColumn("p", F.lit(0).cast("long")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    columns = ["lang", "source", "term", "p", "part", "tile", "tiles", "terms", "rest"]
    rows = held.select(columns).union(every.select(columns)).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).withColumn(
        "low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))

    def compare(rows: pa.Table) -> pa.Table:
        source, term = (rows[name].combine_chunks().dictionary_encode() for name in ("source", "term"))
        of, which = np.asarray(source.indices), np.asarray(term.indices.fill_null(-1))
        rest, terms, tile = (np.zeros(len(source.dictionary), np.int64) for _ in range(3))
        rest[of], terms[of], tile[of] = rows["rest"], rows["terms"], rows["tile"]
        table = np.repeat(rest[:, None], len(term.dictionary), 1)
        table[of[which >= 0], which[which >= 0]] = np.asarray(rows["p"])[which >= 0]
        # Terms that no source of the task holds differ by the rest; the first part counts it for all terms.
        missing = terms[0] * (rows["part"][0].as_py() == 0) - len(term.dictionary)
        apart = rows["low"][0].as_py() != rows["high"][0].as_py()
        a, b, value = [], [], []
        for i in range(len(rest)):
            j = np.flatnonzero((tile != tile[i]) if apart else np.arange(len(rest)) != i)
            a.append(np.full(len(j), i))
            b.append(j)
            value.append(np.abs(table[i] - table[j]).sum(1) + missing * np.abs(rest[i] - rest[j]))
        a, b, value = map(np.concatenate, (a, b, value))
        return pa.table([pa.array([rows["lang"][0].as_py()] * len(a), pa.string()), source.dictionary.take(pa.array(a)), source.dictionary.take(pa.array(b)),
                         pa.array(value.astype(np.int64))], ["lang", "source", "item", "value"])

    found = rows.groupBy("lang", "low", "high", "part").applyInArrow(compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how far the vocabularies of sources are apart, and by which terms.

    Terms are runs of letters and of characters beyond ASCII, with A-Z lower-cased. A language keeps the terms that at
    least ``least`` of its documents hold. Each source has a share of every kept term (see ``scaled_share``). Rows
    of part ``pair`` give the summed difference to each other source of the language, those of part ``term``
    the ``top`` terms whose share is most above that in the language. Ranks start at 1 with the largest value; equal values
    are in the order of their items. Null ``text``, ``lang`` and ``source`` are empty ones; ids play no part, so each row is a document.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = stored(term_counts(docs), "counts")
    kept = found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least)
    found = stored(found.join(kept.select("lang", "term"), ["lang", "term"]).select("lang", "source", "term", "n"), "kept")

    in_lang = found.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = in_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    filled = {"terms": 0, "lang_total": 0, "total": 0}
    groups = stored(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(filled), "sources")
    all_terms = F.col("terms") * SMOOTHING
    shares = found.join(groups, ["lang", "source"]).withColumn("p", scaled_share(F.col("n"), F.col("total") + all_terms))

    rest = F.when(F.col("terms") > 0, scaled_share(F.lit(0), F.col("total") + all_terms)).otherwise(0).cast("long")
    pairs = source_distances(shares.select("lang", "source", "term", "p"), groups.select("lang", "source", "terms", rest.alias("rest")))
    above = (shares.join(in_lang, ["lang", "term"]).withColumn("value", F.col("p") - scaled_share(F.col("lang_n"), F.col("lang_total") + all_terms))
             .where("value > 0").select("lang", "source", F.col("term").alias("item"), "value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns)
            .union(above.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= top).select(columns)))
