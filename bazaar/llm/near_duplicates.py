"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is the ``sketch_size``
smallest hashes of its set. For two sets, the smallest hashes of their union that
both sketches hold estimate the Jaccard similarity.

1. Documents with equal sets form one class; only its smallest id goes on.
2. Inverted lists of sketch values propose pairs. Two similar sets share at least
   ``shared_values`` sketch values (but for a chance of 1e-9), so each document is
   listed only under its rarest values: enough that one shared value must remain.
   A passage that a third of the corpus quotes has common values and drops out of
   the lists, unless it makes up most of a document.
3. The members of a short list are compared with each other. Of a long list only a few
   members, the pivots, are compared with the rest, which usually connects it.
   Documents with several lists in common meet in one of them.
4. The union sketch rejects most wrong pairs; the full sets decide about the others.
5. Documents that the pivots left unconnected in long lists are listed anew, under the rarest
   shingles of their full sets. Texts that only fill in the same template have enough shingles of
   their own and drop out. The others are compared on full sets with everything these lists join
   them to, tile by tile, so that a task has a bounded number of documents and reports links
   instead of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.components import connected_components
from bazaar.llm.tables import stored_for_merging as stored
from bazaar.llm.words import word_blocks

PIVOTS = 16
LIST_PART = 4096
BLOCK_PAIRS = 4096
LEFT, RIGHT = 512, 2048


def shared_values(size: int, percent: int, miss: float = 1e-9) -> int:
    """Sketch values that two sets of at least this similarity share, but for a chance of ``miss``."""
    p, below, count = percent / 100, 0.0, 0
    while (below := below + comb(size, count) * p**count * (1 - p) ** (size - count)) < miss:
        count += 1
    return max(count, 1)


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for _, words in word_blocks(texts, lower=True):
        n = np.diff(words.first)
        starts = words.windows(shingle)
        hashes = words.runs(starts, starts + shingle)
        bounds = np.r_[0, np.cumsum(np.maximum(n - shingle + 1, 0))]
        short = words.runs(words.first[:-1], words.first[1:])
        for i in range(len(n)):
            yield np.unique(hashes[bounds[i] : bounds[i + 1]]) if n[i] >= shingle else short[i : i + (n[i] > 0)]


def sketches(docs: DataFrame, shingle: int, size: int | None) -> DataFrame:
    """``(doc_id, n_shingles, set_id, sketch)``; ``set_id`` is equal for equal sets and null for empty ones.

    Without ``size`` the sketch is the whole set.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, kept = [], [], []
            for values in shingle_sets(batch.column(1), shingle):
                counts.append(len(values))
                ids.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None)
                kept.append(values[:size])
            bounds = np.r_[0, np.cumsum([len(x) for x in kept])].astype(np.int32)
            flat = np.concatenate(kept).view(np.int64) if kept else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))], ["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(build, T.StructType([
        docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.BinaryType()),
        T.StructField("sketch", T.ArrayType(T.LongType()))]))


def inverted_lists(sets: DataFrame, size: int | None, percent: int) -> DataFrame:
    """``(value, doc_id, n_shingles, members, listed)``: each document under its rarest sketch values, ``listed``.

    Two sets of the wanted similarity that have a sketch overlap of ``t`` out of ``m`` values
    share one of the ``m - t + 1`` rarest values of each. ``size`` is that of the sketches, None for whole sets.
    """
    listed = sets.select(F.explode("sketch").alias("value"), "doc_id", "n_shingles")
    common = listed.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    # A set with a partner whose union fits the sketch shares `percent` of its values with it.
    overlap = F.ceil(F.col("n_shingles") * percent / 100)
    if size is not None:
        overlap = F.when(F.col("n_shingles") * 100 <= size * percent, overlap).otherwise(shared_values(size, percent))
    places = F.col("n_common") - overlap + 1  # the values without a second holder are the rarest and take the first places
    by_doc = (listed.join(common, "value").groupBy("doc_id", "n_shingles")
              .agg(F.array_sort(F.collect_list(F.struct("members", "value"))).alias("values"))
              .withColumn("n_common", F.size("values")).withColumn("places", places.cast("int")).where("places > 0"))
    values = F.slice("values", F.lit(1), F.col("places"))
    return by_doc.select("doc_id", "n_shingles", F.explode(values).alias("v"), values["value"].alias("listed")).select(
        F.col("v.value").alias("value"), "doc_id", "n_shingles", F.col("v.members").alias("members"), "listed")


def _order(doc: str) -> Column:
    """A number between 0 and 1 that orders documents at random, but always alike."""
    return F.xxhash64(doc, F.lit(1)).cast("double") / 2.0**64 + 0.5


def proposed_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of a pivot ``a`` and another member ``b`` of its list, of similar sizes.

    The first members by ``_order`` are pivots: about ``PIVOTS`` of a long list, and all of a
    short one. A long list is dealt out in parts, each of which meets all pivots.
    """
    parts = F.ceil(F.col("members") / LIST_PART).cast("int")
    pivot = lists.where(_order("doc_id") * F.col("members") < PIVOTS).select(
        "value", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.col("doc_id").alias("a"),
        F.col("n_shingles").alias("na"), F.col("listed").alias("la"))
    rest = lists.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(2)), parts).cast("int")).withColumnRenamed("doc_id", "b")
    alike = ((F.col("na") * 100 >= F.col("n_shingles") * percent) & (F.col("n_shingles") * 100 >= F.col("na") * percent))
    after = (_order("a") < _order("b")) | ((_order("a") == _order("b")) & (F.col("a") < F.col("b")))
    meet = F.array_min(F.array_intersect("la", "listed")) == F.col("r.value")
    return rest.alias("r").join(pivot.alias("p"), (F.col("r.value") == F.col("p.value")) & (F.col("r.part") == F.col("p.part"))
                                & alike & after & meet).select("a", "b")


def likely_pairs(pairs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose union sketch allows the wanted similarity."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"s{name}"))

    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, size)
    both = F.size(F.array_intersect("union", F.array_intersect("sa", "sb")))
    enough = F.when(F.size("union") < size, F.col("both") * 100 >= F.size("union") * percent).otherwise(
        F.col("both") >= shared_values(size, percent))
    return (pairs.join(side("a"), "a").join(side("b"), "b").withColumn("union", union).withColumn("both", both)
            .where(enough).select("a", "b"))


def similar_pairs(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets have the wanted Jaccard similarity.

    Pairs are confirmed in blocks of about ``BLOCK_PAIRS``, dealt out by ``b``. A block gets each of its
    texts once, so a pivot's text travels once a block and not once a pair.
    """
    def confirm(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        sets = dict(zip(texts["doc_id"].to_pylist(), shingle_sets(texts["text"], shingle), strict=True))
        keep = []
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True):
            x, y = sets[a], sets[b]
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        return pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    blocks = max(1, pairs.count() // BLOCK_PAIRS)
    dealt = pairs.select("a", "b", F.pmod(F.xxhash64("b", F.lit(3)), F.lit(blocks)).alias("block"))
    wanted = dealt.select(F.col("block").alias("place"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return (wanted.join(texts, "doc_id").groupBy("place").cogroup(dealt.groupBy("block"))
            .applyInArrow(confirm, pairs.select("a", "b").schema))


def spread_lists(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, component, first)`` for the lists with documents of several components; ``first`` is a list's smallest id."""
    placed = lists.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    spread = placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.min("doc_id").alias("first")).where("low < high")
    return placed.join(spread.select("value", "first"), "value").select("doc_id", "component", "first").distinct()


def unconnected_pairs(lists: DataFrame, labels: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between documents of long lists that are in different components so far.

    Lists that share documents make up a cluster. Each pair in question has an end outside the cluster's
    most frequent component, so only those documents (left) are compared with all others (right).
    """
    open_ids = spread_lists(lists.where(F.col("members") > PIVOTS).select("value", "doc_id"), labels).select("doc_id").distinct()
    whole = stored(sketches(texts.join(open_ids, "doc_id", "left_semi"), shingle, None), "sets")
    placed = stored(spread_lists(inverted_lists(whole, None, percent).select("value", "doc_id"), labels), "clusters")
    clusters = connected_components(placed.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    member = stored(placed.select("doc_id", "component").distinct().join(
        clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "doc_id", "left")
        .withColumn("cluster", F.coalesce("cluster", "doc_id")), "clusters")
    main = (member.groupBy("cluster", "component").agg(F.count("*").alias("n")).groupBy("cluster").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("right"), F.max("n").alias("n")))
    member = member.join(main, "cluster").withColumn("lefts", F.ceil((F.col("right") - F.col("n")) / LEFT).cast("int")).withColumn(
        "rights", F.ceil(F.col("right") / RIGHT).cast("int"))
    own_left, own_right = (F.pmod(F.xxhash64("doc_id", F.lit(4)), F.col(n)).cast("int") for n in ("lefts", "rights"))
    left = member.where("component <> main").select("cluster", "doc_id", "component", F.lit(True).alias("is_left"), own_left.alias("l"),
                                                    F.explode(F.sequence(F.lit(0), F.col("rights") - 1)).alias("r"))
    right = member.select("cluster", "doc_id", "component", F.lit(False).alias("is_left"),
                          F.explode(F.sequence(F.lit(0), F.col("lefts") - 1)).alias("l"), own_right.alias("r"))

    def compare(rows: pa.Table) -> pa.Table:
        sets = list(shingle_sets(rows["text"], shingle))
        sizes, (_, group) = np.array([len(x) for x in sets]), np.unique(rows["component"].to_numpy(), return_inverse=True)
        known, flat = np.unique(np.concatenate(sets), return_inverse=True)
        starts, is_left = np.cumsum(sizes) - sizes, rows["is_left"].to_numpy()
        a, b, marked = [], [], np.zeros(len(known), np.int64)
        for i in np.flatnonzero(is_left):
            own = flat[starts[i] : starts[i] + sizes[i]]
            marked[own] = 1
            both = np.add.reduceat(marked[flat], starts)
            marked[own] = 0
            found = np.flatnonzero((100 * both >= percent * (sizes + sizes[i] - both)) & (group != group[i]) & ~is_left)
            found = found[np.unique(group[found], return_index=True)[1]]  # one link to a component connects it
            a += [i] * len(found)
            b += found.tolist()
        ids = rows["doc_id"].combine_chunks()
        return pa.table([ids.take(pa.array(a, pa.int64())), ids.take(pa.array(b, pa.int64()))], ["a", "b"])

    kind = texts.schema["doc_id"].dataType
    return left.union(right).join(texts, "doc_id").groupBy("cluster", "l", "r").applyInArrow(
        compare, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def near_duplicate_groups(docs: DataFrame, percent: int = 75, shingle: int = 5, sketch_size: int = 48) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked if their sets of ``shingle``-word sequences (A-Z lower-cased)
    have ``percent`` or more of their union in common; ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the document that has it. A text of fewer words
    is one sequence; a null or blank one has none and is linked with nothing, and so is a row
    without ``doc_id``. Rows that repeat a ``doc_id`` are taken as copies of one document.
    """
    sets = stored(sketches(docs, shingle, sketch_size), "sketches")
    classes = stored(sets.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id")
                     .agg(F.min("doc_id").alias("class_id")), "classes")
    single = (sets.join(classes.withColumnRenamed("class_id", "doc_id"), ["doc_id", "set_id"])
              .dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "sketch"))
    single = stored(single, "sets")
    lists = stored(inverted_lists(single, sketch_size, percent), "lists")
    texts = stored(docs.select("doc_id", "text").join(lists.select("doc_id").distinct(), "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"]), "texts")

    likely = stored(likely_pairs(proposed_pairs(lists, percent), single, sketch_size, percent), "pairs")
    links = stored(similar_pairs(likely, texts, shingle, percent), "links")
    labels = connected_components(links)
    missing = stored(unconnected_pairs(lists, labels, texts, shingle, percent), "links")
    if not missing.isEmpty():
        labels = connected_components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(missing))

    groups = classes.join(labels.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "set_id", F.coalesce("component", "class_id").alias("component"))
    found = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sets.join(groups, "set_id", "left").select("doc_id", "n_shingles", found.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
