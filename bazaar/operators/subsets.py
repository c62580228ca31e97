"""Exact distinct counts for every subset of a few dimensions.

A cube with distinct counts multiplies each row by the number of subsets and then shuffles all of these rows.
Here rows travel once, to the part of their key. As a key lies in one part only, each part counts its own keys
for all subsets, and the counts of the parts add up.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _merged(code: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Dense numbers for the pairs of two codes."""
    return np.unique(code * (other.max() + 1) + other, return_inverse=True)[1]


def distinct_per_subset(rows: DataFrame, key: str, dims: Sequence[str], name: str, parts: int) -> DataFrame:
    """``name``: the distinct non-NULL values of ``key`` for each subset of ``dims`` and combination of their values.

    Returns the dimensions, NULL where left out, and ``grouping``, in which the bits of those left out are set, the last
    dimension's being the lowest, as in ``grouping_id()``. NULL is a value of its own. Keys are dealt out to ``parts``,
    each of which is counted in the memory of one task.
    """
    kinds = T.StructType([*(rows.schema[d] for d in dims), T.StructField("grouping", T.LongType()), T.StructField(name, T.LongType())])

    def count(part: pa.Table) -> pa.Table:
        keys, *codes = (part[c].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy().astype(np.int64) for c in (key, *dims))
        combination = np.zeros(len(keys), np.int64)
        for code in codes:
            combination = _merged(combination, code)
        example = np.unique(combination, return_index=True)[1]  # a row of each combination
        found = []
        for grouping, left_out in enumerate(product((False, True), repeat=len(dims))):
            group = np.zeros(len(example), np.int64)
            for code, out in zip(codes, left_out, strict=True):
                group = group if out else _merged(group, code[example])
            groups = int(group.max()) + 1
            pairs = np.sort(keys * groups + group[combination])
            sizes = np.bincount(pairs[np.r_[True, pairs[1:] != pairs[:-1]]] % groups, minlength=groups)
            values = part.select(dims).take(pa.array(example[np.unique(group, return_index=True)[1]]))
            found.append(pa.table([*(pa.nulls(groups, c.type) if out else c for c, out in zip(values.columns, left_out, strict=True)),
                                   pa.array([grouping] * groups, pa.int64()), pa.array(sizes, pa.int64())], names=kinds.names))
        return pa.concat_tables(found)

    held = rows.where(F.col(key).isNotNull()).select(F.pmod(F.xxhash64(key), F.lit(parts)).alias("_part"), key, *dims)
    return held.groupBy("_part").applyInArrow(count, kinds).groupBy(*dims, "grouping").agg(F.sum(name).alias(name))
