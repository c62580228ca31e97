"""What each text filter removes, for every order in which the filters could run.

Five filters mark documents that are too short, repetitive, shouting, full of symbols or copies.
Which of them gets the credit for a removal depends on their order, so all 120 orders are played
through. Documents that fail the same filters behave alike in every order: the corpus is first
counted into one cell for each part and set of failed filters, at most 32 a part. Each cell then
folds over the array of orders with ``transform`` and ``aggregate`` into 600 rows of counts (a row
for each order and step), and equal places of the cells of a part are added up.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_on_its_own(text: Column) -> Column:
    """The filters A to D that a text fails, as bits 1, 2, 4 and 8."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = (F.size(words) < 200,
             100 * F.size(F.array_distinct(words)).cast("long") < 50 * F.size(words).cast("long"),
             100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 3 * F.length(text).cast("long"),
             text.rlike(r"[#$%&*|]"))
    return sum((fail.cast("int") * (1 << i) for i, fail in enumerate(fails)), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """``(part, failed, n, good, toxic)``: documents by part and set of failed filters, and how many of them carry a label."""
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(F.max((F.coalesce("quality", F.lit(0)) == 1).cast("int")).alias("good"),
                                         F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("int")).alias("toxic"))
    facts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                        F.unhex(F.sha2(text, 256)).alias("text_id"), failed_on_its_own(text).alias("failed")).join(marks, "doc_id", "left")

    # Equal texts are counted together before they meet, so a text with very many copies is a few rows.
    alike = ["text_id", "part", "failed", "good", "toxic"]
    sets = facts.groupBy(*alike, "doc_id").agg(F.count("*").alias("n")).groupBy(*alike).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.coalesce(F.min_by("n", "doc_id"), F.lit(0)).alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_unnamed"))
    earliest = F.col("first").eqNullSafe(F.min("first").over(Window.partitionBy("text_id")))
    originals = F.when(earliest, F.col("n_first")).otherwise(0) + F.col("n_unnamed")
    split = F.explode(F.array(F.struct(F.col("failed"), F.col("originals").alias("n")),
                              F.struct((F.col("failed") + COPY).alias("failed"), (F.col("n") - F.col("originals")).alias("n"))))
    return (sets.withColumn("originals", originals).select("part", "good", "toxic", split.alias("cell")).groupBy("part", "cell.failed")
            .agg(F.sum("cell.n").alias("n"), *(F.sum(F.when(F.col(mark) == 1, F.col("cell.n")).otherwise(0)).alias(mark) for mark in ("good", "toxic"))))


def folded_orders() -> Column:
    """For a cell with the columns of ``failure_cells``, its ``COUNTS`` at each step of each order, in the order of ``ORDERS``."""
    failed, zero = F.col("failed"), F.lit(0).cast("long")

    def step(state: Column, bit: Column) -> Column:
        gone, fails = failed.bitwiseAND(state["seen"]) != 0, failed.bitwiseAND(bit) != 0
        removed = fails & ~gone
        counts = ((~gone & ~fails, "n"), (removed, "n"), (fails & gone, "n"), (failed == bit, "n"), (removed, "good"), (removed, "toxic"))
        row = F.struct(*(F.when(when, F.col(of)).otherwise(zero).alias(name) for name, (when, of) in zip(COUNTS, counts, strict=True)))
        return F.struct((state["seen"] + bit).alias("seen"), F.concat(state["steps"], F.array(row)).alias("steps"))

    no_steps = F.array().cast(f"array<struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>>")
    bits = F.array(*(F.array(*(F.lit(1 << FILTERS.index(letter)) for letter in order)) for order in ORDERS))
    start = F.struct(F.lit(0).alias("seen"), no_steps.alias("steps"))
    return F.flatten(F.transform(bits, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def audit_filter_orders(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter removes at each step of each order, for every value of the column ``part`` (null: empty string).

    A document fails A with fewer than 200 words, B if under half of its words are distinct, C if over
    3% of its characters are capitals A-Z, D if it holds one of ``#$%&*|``, and E if a document with a
    smaller ``doc_id`` has the same text, removed or not. A null text is an empty one. Rows that repeat a
    ``doc_id`` are no copies of each other, and a row without one is no copy and has none.

    Returns ``(part, filter_order, step)`` with the filter of that step's counts of documents: ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing the filter, removed before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed by it with
    ``quality`` or ``toxic`` 1 in ``labels``, a label of any row with the ``doc_id`` counts) and
    ``shapley``, what the filter removes over all orders together.
    """
    cells = failure_cells(docs, labels, part)
    sums = cells.select("part", F.posexplode(folded_orders()).alias("place", "counts")).groupBy("part", "place").agg(
        *(F.sum(f"counts.{name}").alias(name) for name in COUNTS))
    order = F.element_at(F.array(*map(F.lit, ORDERS)), F.floor(F.col("place") / len(FILTERS)).cast("int") + 1)
    step = F.col("place") % len(FILTERS) + 1
    return (sums.withColumn("filter_order", order).withColumn("step", step)
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))))
            .select("part", "filter_order", "step", *COUNTS, "shapley"))
