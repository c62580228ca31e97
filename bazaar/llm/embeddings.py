"""Near-duplicate vectors by randomly rotated binary codes.

A random rotation turns a vector of any direction into one whose signs say as much about
every other direction. The signs are its code; the stored factor, the inner product of the
code with the vector itself, makes the code's inner product with another vector an unbiased
estimate of theirs, with an error whose spread is known. In a bucket of vectors that share
some bits of the code, a pair is recomputed exactly only where the estimate lies within
``SPREADS`` standard deviations of the wanted cosine.

Equal vectors are one vector with a weight. Large buckets are compared tile by tile, so a
task holds a bounded number of vectors, and tiles report sums and a tree of links instead
of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.components import connected_components
from bazaar.llm.tables import stored

SPREADS = 4.0
BUCKET = 512
TILE = 2048
STRIP = 512


def bucket_plan(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits per table and number of tables: ``BUCKET`` vectors a bucket if spread evenly, and ``recall`` at the wanted cosine."""
    bits = max(1, ceil(log2(max(vectors, 2) / BUCKET))) if vectors > BUCKET else 0
    if not bits:
        return 0, 1
    same = (1 - acos(cosine) / pi) ** bits
    return bits, ceil(log(1 - recall) / log(1 - same))


def rotation(size: int, bits: int, seed: int = 5) -> np.ndarray:
    """At least ``bits`` rows in whole random rotations, scaled so that inner products stay as they are."""
    rng, turns = np.random.default_rng(seed), max(1, -(-bits // size))
    return np.vstack([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(turns)]) / np.sqrt(turns)


def unit_vectors(rows: pa.Array) -> list[np.ndarray | None]:
    """Each vector in double precision with length 1; None for those that are null, zero or not finite throughout."""
    sizes = np.asarray(rows.value_lengths().fill_null(0))
    flat = np.asarray(rows.flatten().cast(pa.float64()).fill_null(float("nan")))
    found: list[np.ndarray | None] = []
    for part in np.split(flat, np.cumsum(sizes)[:-1]) if len(sizes) else []:
        largest = np.abs(part).max() if len(part) else 0.0
        part = part / largest if np.isfinite(largest) and largest > 0 else None
        found.append(None if part is None else part / np.sqrt(part @ part))
    return found


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, size, vector_key, vector)`` of every row; the key is equal for equal vectors, and null for unusable ones and rows without id."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.column(0).is_valid().to_pylist()
            raw = [u.tobytes() if u is not None and known else None for u, known in zip(unit_vectors(batch.column(1)), named, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r and len(r) // 8 for r in raw], pa.int32()),
                 pa.array([r and hashlib.blake2b(r, digest_size=16).digest() for r in raw], pa.binary()), pa.array(raw, pa.binary())],
                ["vec_id", "size", "vector_key", "vector"])

    return vectors.select("vec_id", "embedding").mapInArrow(read, T.StructType([
        vectors.schema["vec_id"], T.StructField("size", T.IntegerType()), T.StructField("vector_key", T.BinaryType()),
        T.StructField("vector", T.BinaryType())]))


def coded(single: DataFrame, bits: int, tables: int) -> DataFrame:
    """Add each vector's ``code``, its ``factor`` and its ``buckets``, one number per table."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            codes, factors, buckets = [], [], []
            for raw in batch.column(batch.schema.get_field_index("vector")).to_pylist():
                unit = np.frombuffer(raw)
                if len(unit) not in turns:
                    turns[len(unit)] = rotation(len(unit), max(256, bits * tables))
                turned = turns[len(unit)] @ unit
                signs = turned > 0
                codes.append(np.packbits(signs).tobytes())
                factors.append(np.abs(turned).sum() / np.sqrt(len(turned)))
                places = signs[: bits * tables].reshape(tables, bits)
                buckets.append((places @ (1 << np.arange(bits, dtype=np.int64))).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary()), pa.array(factors, pa.float64()),
                                              pa.array(buckets, pa.list_(pa.int64()))], [*batch.schema.names, "code", "factor", "buckets"])

    return single.mapInArrow(encode, T.StructType([*single.schema.fields, T.StructField("code", T.BinaryType()),
                                                   T.StructField("factor", T.DoubleType()), T.StructField("buckets", T.ArrayType(T.LongType()))]))


def linked_pairs(units: np.ndarray, signs: np.ndarray, factors: np.ndarray, left: np.ndarray, right: np.ndarray,
                 turn: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row in ``left`` and one in ``right`` whose exact cosine reaches the wanted one."""
    a, b, length = [], [], signs.shape[1]
    turned = (units[right] @ turn.T).astype(np.float32).T
    for at in range(0, len(left), STRIP):
        rows = left[at : at + STRIP]
        estimate = (signs[rows] @ turned) / (np.sqrt(length) * factors[rows, None])
        spread = np.sqrt(np.maximum(1 - factors[rows] ** 2, 0) / factors[rows] ** 2 / (length - 1))[:, None]
        i, j = np.nonzero(estimate >= cosine - SPREADS * spread - 1e-4)
        i, j = rows[i], right[j]
        for part in range(0, len(i), 1 << 16):  # exact recomputation
            x, y = i[part : part + (1 << 16)], j[part : part + (1 << 16)]
            near = np.einsum("ij,ij->i", units[x], units[y]) >= cosine
            a.append(x[near])
            b.append(y[near])
    return (np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, np.int64),) * 2


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first one it is connected with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare_tile(rows: pa.Table, bits: int, cosine: float) -> pa.Table:
    """The links of one tile of a bucket that no earlier table has found.

    One row per linked vector: the first vector of the tile it is connected with, and its number of links.
    """
    column = {name: rows.column(name) for name in rows.schema.names}
    size, table = column["size"][0].as_py(), column["nth"][0].as_py()
    units = np.frombuffer(b"".join(column["vector"].to_pylist())).reshape(-1, size)
    packed = np.frombuffer(b"".join(column["code"].to_pylist()), np.uint8).reshape(len(units), -1)
    part = np.asarray(column["part"])
    buckets = np.asarray(column["buckets"].combine_chunks().flatten()).reshape(len(units), -1)
    turn = rotation(size, max(256, bits * buckets.shape[1]))
    signs = np.unpackbits(packed, axis=1)[:, : len(turn)].astype(np.float32) * 2 - 1
    left, right = (np.flatnonzero(part == column[side][0].as_py()) for side in ("low", "high"))
    a, b = linked_pairs(units, signs, np.asarray(column["factor"]), left, right, turn, cosine)
    new = ((a < b) | (part[a] != part[b])) & ~(buckets[a, :table] == buckets[b, :table]).any(1)
    a, b = a[new], b[new]
    weight = np.asarray(column["copies"])
    links = np.bincount(a, weight[b], len(units)) + np.bincount(b, weight[a], len(units))
    linked, ids = np.flatnonzero(links), column["vec_id"].combine_chunks()
    first = smallest_linked(len(units), a, b)
    return pa.table([ids.take(pa.array(linked)), ids.take(pa.array(first[linked])), pa.array(links[linked].astype(np.int64))],
                    ["vec_id", "first", "links"])


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.999) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Two vectors are linked if the cosine of ``embedding`` in double precision is at least ``cosine``;
    a pair exactly at it is found with probability ``recall``, a closer one more surely, and no pair below
    it is linked. ``component_id`` is the smallest id reachable over links. Vectors that are null, empty,
    zero or hold a null or non-finite component link with nothing, nor do vectors of different length or
    rows without ``vec_id``. Rows that repeat an id count as separate vectors in ``n_links``.
    """
    every = stored(distinct_vectors(vectors), "vectors")
    usable = every.where("vector_key IS NOT NULL")
    single = stored(usable.groupBy("vector_key", "size").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
                                                             F.first("vector").alias("vector")), "vectors")
    bits, tables = bucket_plan(single.count(), cosine, recall)
    codes = stored(coded(single.drop("vector_key"), bits, tables), "codes")
    placed = codes.select("*", F.posexplode("buckets").alias("nth", "bucket"))
    sizes = placed.groupBy("size", "nth", "bucket").agg(F.count("*").alias("members"))
    parts = F.ceil(F.col("members") / TILE).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    tiles = (placed.join(sizes.where("members > 1"), ["size", "nth", "bucket"])
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int")).withColumn("other", other)
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .drop("members", "other"))
    id_type = vectors.schema["vec_id"].dataType

    def compare(rows: pa.Table) -> pa.Table:
        return compare_tile(rows, bits, cosine)

    found = stored(tiles.groupBy("size", "nth", "bucket", "low", "high").applyInArrow(compare, T.StructType(
        [T.StructField("vec_id", id_type), T.StructField("first", id_type), T.StructField("links", T.LongType())])), "links")
    labels = connected_components(found.select(F.col("vec_id").alias("a"), F.col("first").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = stored(single.select("vector_key", "vec_id", "copies").join(links, "vec_id", "left")
                     .join(labels.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
                         "vector_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "vec_id").alias("component_id")), "classes")
    by_row = usable.select("vec_id", "vector_key").join(classes, "vector_key").select("vec_id", "n_links", "component_id")
    rest = every.where("vector_key IS NULL").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return by_row.union(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

