"""Mixing sources to target numbers of words by entropy balancing.

Every document gets a rate, the expected number of times the mix takes it. Of all
rates between 0 and ``most`` that bring each source to its target, the ones closest
to an even rate of ``most / 2`` (in relative entropy) have the form
``most / (1 + exp(-tilt * size))`` with one tilt per source. The tilts solve a convex
problem by Newton steps, each one aggregation over the sizes; rates are then rounded
to whole copies so that the running total of each source stays on course, and what is
left of a source's target is taken as part of a copy.

Only a document's source and size matter for its rate, so everything but the last
step works on counts of documents by source, size and slot (a hash of the id that
splits frequent sizes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import stored
from bazaar.llm.words import WORD

SLOTS = 64
UNIT = 1 << 20
STEPS = 60
TOLERANCE = 1e-7


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``number`` and ``target`` to ``(source, source_size)``, one row per source.

    Sources in code point order, null last, take ``weights`` in turn. The targets sum to
    ``share`` times all sizes; none exceeds ``most`` times its source, and what that
    withholds goes to the others by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "number")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    filled = by_room.rowsBetween(Window.unboundedPreceding, -1)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(filled), F.lit(0.0)))
             / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("number", F.row_number().over(by_name) - 1).withColumn("weight", weight)
            .withColumn("limit", most * F.col("source_size")).withColumn("room", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "number", "level"))).over(everything)["level"])
            .select("source", "source_size", "number",
                    F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target")))


def _rate(tilt: Column, size: Column, most: float) -> Column:
    return most / (1 + F.exp(-tilt * size))


def solve_tilts(counts: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``(number, tilt)`` for which the expected words of each source meet its target.

    ``counts`` has ``(number, size, n)``. A step outside the interval known to hold the
    solution is replaced by its middle. A source at a limit has an infinite tilt.
    """
    scale = F.col("source_size") / F.greatest(F.col("documents"), F.lit(1))
    known = counts.groupBy("number").agg(F.sum("n").alias("documents"))
    state = stored(targets.join(known, "number").select(
        "number", "target", scale.alias("scale"), F.lit(0.0).alias("tilt"), F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"),
        ((F.col("target") <= 0) | (F.col("target") >= most * F.col("source_size") * (1 - 1e-12))).alias("limit"),
        F.lit(False).alias("done")), "tilts")
    for _ in range(STEPS):
        x = F.col("size") / F.col("scale")
        rate = _rate(F.col("tilt"), x, most)
        sums = (counts.join(state.where("NOT limit AND NOT done"), "number").groupBy("number").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("words"),
            F.sum(F.col("n") * F.col("size") * x * rate * (1 - rate / most)).alias("slope")))
        over = F.col("words") - F.col("target")
        low = F.when(over < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(over >= 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - over / F.col("slope")
        beyond = F.when(F.col("high").isNull(), 2 * F.abs("low") + 1).when(F.col("low").isNull(), -2 * F.abs("high") - 1).otherwise(
            (F.col("low") + F.col("high")) / 2)
        wild = (F.col("slope") <= 0) | F.col("step").isNull() | F.isnan("step") | (F.abs("step") > 4 * F.abs("tilt") + 4) | (
            F.coalesce(F.col("step") <= F.col("low"), F.lit(False)) | F.coalesce(F.col("step") >= F.col("high"), F.lit(False)))
        done = F.abs(over) <= TOLERANCE * F.col("target") + 1e-6
        state = stored(
            state.join(sums, "number", "left").withColumn("done", F.col("done") | F.coalesce(done, F.lit(False)))
            .withColumn("step", step).withColumn("low", low).withColumn("high", high)
            .withColumn("tilt", F.when(F.col("done") | F.col("limit"), F.col("tilt")).when(wild, beyond).otherwise(F.col("step")))
            .select(state.columns), "tilts")
        if state.where("NOT limit AND NOT done").isEmpty():
            break
    at_limit = F.when(F.col("target") > 0, F.lit(float("inf"))).otherwise(F.lit(float("-inf")))
    return state.select("number", F.when(F.col("limit"), at_limit).otherwise(F.col("tilt") / F.col("scale")).alias("tilt"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
                carry: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, source, size, source_size, target, rate, taken)`` and the columns ``carry`` for every row of ``docs``.

    ``size`` counts the words of ``text`` (null: 0) and ``taken`` the words that the mix takes of
    the row, repeats counted: whole copies, except that a source's last words may be part of one.
    ``taken`` never exceeds ``most * size``, sums to the rounded target of each source, and is the
    same in every run. See ``source_targets`` for the targets. Rows with a null source form a
    source; rows without ``doc_id`` or with a repeated one are mixed like any other.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size"), F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot"), *carry), "sizes")
    cells = sized.groupBy("source", "size", "slot").agg(F.count("*").alias("n"))
    targets = source_targets(cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), weights, share, most)
    targets = stored(targets, "targets")
    cells = stored(cells.join(targets, cells["source"].eqNullSafe(targets["source"])).drop(targets["source"]), "cells")
    tilts = solve_tilts(cells.where("size > 0").groupBy("number", "size").agg(F.sum("n").alias("n")), targets, most)

    # Copies of the documents up to the k-th of a cell, from running totals of whole units.
    units = F.round(UNIT * F.when(F.col("size") > 0, _rate(F.col("tilt"), F.col("size"), most)).otherwise(0)).cast("long")
    along = Window.partitionBy("number").orderBy("size", "slot")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.join(tilts, "number", "left").withColumn("units", F.coalesce(units, F.lit(0)))
    cells = cells.withColumn("begun", F.coalesce(F.sum(F.col("n") * F.col("units")).over(before), F.lit(0)) + UNIT // 2)

    def copies(k: Column) -> Column:
        return F.floor((F.col("begun") + k * F.col("units")) / UNIT) - F.floor(F.col("begun") / UNIT)

    # What whole copies miss of the target is added to, or taken from, the largest documents with room for it.
    whole = Window.partitionBy("number")
    lack = F.round("target").cast("long") - F.sum(F.col("size") * F.col("copies")).over(whole)
    room = F.when(F.col("lack") > 0, F.col("size") * (most * F.col("n") - F.col("copies"))).otherwise(F.col("size") * F.col("copies"))
    largest_first = Window.partitionBy("number").orderBy(F.col("size").desc(), F.col("slot").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cells = (cells.withColumn("copies", copies(F.col("n"))).withColumn("lack", lack).withColumn("room", room)
             .withColumn("part", F.greatest(F.lit(0), F.abs("lack") - F.coalesce(F.sum("room").over(largest_first), F.lit(0)))))

    place = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("doc_id", *carry))
    rows = sized.withColumn("place", place).alias("d").join(
        cells.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.size") == F.col("c.size"))
        & (F.col("d.slot") == F.col("c.slot"))).select("d.doc_id", "d.source", "d.size", "place", "source_size", "target",
                                                       "units", "begun", "lack", "part", *carry)
    upto, own = copies(F.col("place") - 1), copies(F.col("place")) - copies(F.col("place") - 1)
    ahead = F.when(F.col("lack") > 0, F.col("size") * (most * (F.col("place") - 1) - upto)).otherwise(F.col("size") * upto)
    room = F.when(F.col("lack") > 0, F.col("size") * (most - own)).otherwise(F.col("size") * own)
    change = F.signum("lack").cast("long") * F.least(room, F.greatest(F.lit(0), F.col("part") - ahead))
    return rows.select("doc_id", "source", "size", "source_size", "target", (F.col("units") / UNIT).alias("rate"),
                       (F.col("size") * own + change).cast("long").alias("taken"), *carry)


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as ``mix_sources`` takes it, with the same columns.

    Only whole documents are taken: a part of a copy counts as one from half of the document on, so a
    source misses its target by at most half a document.
    """
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    times = F.round(F.try_divide("taken", "size")).cast("int")
    plan = mix_sources(keyed, carry=["_row"], **options).select("_row", times.alias("_times")).where("_times > 0")
    return keyed.join(plan, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns)
