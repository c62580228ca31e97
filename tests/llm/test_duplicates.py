"""Near duplicates, repeated passages and similar vectors against direct comparisons on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm.embeddings import near_duplicate_vectors
from bazaar.llm.near_duplicates import inverted_lists, near_duplicate_groups, sketches
from bazaar.llm.substrings import remove_repeated_passages
from bazaar.llm.tables import stored_for_merging

DOCS = "doc_id LONG, text STRING, anchor STRING"


def texts_with_copies(groups: int, copies: int, words: int, edits: int) -> list[str]:
    """Invented texts: groups of copies with a few words changed, and a passage that many share."""
    rng = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(60))
    found = []
    for g in range(groups):
        base = [f"w{rng.randrange(900)}" for _ in range(words)]
        for c in range(copies):
            text = list(base)
            for _ in range(rng.randrange(edits + 1)):
                text[rng.randrange(words)] = f"x{rng.randrange(900)}"
            found.append(" ".join(text) + (f" {passage} end{g}" if c % 3 == 0 else ""))
    return found


def components(ids: list[int], linked) -> dict[int, int]:
    root = {i: i for i in ids}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for n, i in enumerate(ids):
        for j in ids[:n]:
            if find(i) != find(j) and linked(i, j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_near_duplicates_match_all_pairs(spark):
    texts = texts_with_copies(6, 30, 150, 9)
    rows = [(i, t, None) for i, t in enumerate(texts)]
    rows += [(900, None, "a"), (901, "", None), (902, " \n", None), (903, "One two", None), (904, "one  TWO", None), (905, "two one", None),
             (906, texts[0], None), (906, texts[0], None), (None, texts[0], None)]

    def shingles(text: str | None) -> frozenset:
        w = (text or "").lower().split()
        return frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) if len(w) >= 5 else frozenset([tuple(w)] if w else [])

    sets = {i: shingles(t) for i, t, _ in rows if i is not None}
    want = components(sorted(sets), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_texts_of_one_template_are_listed_apart(spark):
    rng = random.Random(5)
    template = " ".join(f"t{i}" for i in range(60))
    texts = [f"{template} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(120)]
    texts += [f"{t.rsplit(' ', 2)[0]} x y" for t in texts[:100:10]]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    lists = inverted_lists(sketches(docs, 5, None), None, 75).groupBy("value").agg(F.sort_array(F.collect_set("doc_id")).alias("ids"))
    together = {tuple(r.ids) for r in lists.select("ids").distinct().collect() if len(r.ids) > 1}
    assert together == {(10 * i, 120 + i) for i in range(10)}
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).where("not kept").collect()} == {120 + i: 10 * i for i in range(10)}


@pytest.mark.parametrize("length", [6, 50])
def test_repeated_passages_match_all_windows(spark, length):
    texts = [*texts_with_copies(4, 6, 120, 3), "a " * 200, "b " + "a " * 130, None, "", "Short text"]
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    first: dict[tuple, int] = {}
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS), length).collect()}
    for i, text, _ in rows:
        w = (text or "").split()
        windows = [tuple(w[j : j + length]) for j in range(len(w) - length + 1)]
        gone = {k for j, x in enumerate(windows) if first.get(x, i) < i for k in range(j, j + length)}
        for x in windows:
            first.setdefault(x, i)
        assert (got[i].n_words, got[i].n_removed, got[i].anchor) == (len(w), len(gone), "kept")
        assert got[i].text.split() == [x for k, x in enumerate(w) if k not in gone]
        assert gone or got[i].text == (text or "")


def test_repeated_passages_leave_the_layout(spark):
    passage = "one two\n  three four five"
    rows = [(1, f" Title\n\n\tcode  here\n{passage}\n", None), (2, f"Other\n\n{passage} end\n", None), (3, f"A\n{passage}\n\nB  c", None),
            (4, f"\t{passage} d\ne", None), (5, f"f  g {passage}\n", None), (6, f" {passage}\n", None), (7, f"h {passage} i", None)]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS), 5).collect()}
    assert got == {1: rows[0][1], 2: "Other\n\nend\n", 3: "A\n\nB  c", 4: "\td\ne", 5: "f  g\n", 6: "", 7: "h i"}


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    vectors = np.vstack([base + rng.normal(scale=s, size=base.shape) for s in (0, 0.1, 0.2, 0.3)] * 5).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3, vectors[0], vectors[0]]
    rows = list(enumerate([*vectors, *odd]))
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows[: len(vectors)] + rows[-2:]}
    cos = {i: {j for j in units if j != i and units[i] @ units[j] >= 0.95} for i in units}
    want = components(sorted(units), lambda i, j: j in cos[i])
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_links, r.component_id) == (len(cos.get(r.vec_id, ())), want.get(r.vec_id, r.vec_id))


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    passage = "one two three four five six"
    rows = [(1, passage, None), (2, f"{passage} seven", None), (2, "a b c d e f g h", None), (3, "a b c d e f", None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, DOCS), 5).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, passage), (2, "a b c d e f g h"), (2, "seven"), (3, "")]


def test_vectors_that_share_an_id_all_come_back(spark):
    rows = [(1, [1.0, 0.0]), (1, None), (2, [1.0, 0.0]), (None, [1.0, 0.0]), (None, None)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in got) == [(0, 0, 0), (0, 0, 0), (1, 0, 1), (1, 1, 1), (2, 1, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_duplicate_groups(docs).count() == 0 and remove_repeated_passages(docs).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id LONG, embedding ARRAY<FLOAT>")).count() == 0


def test_tables_with_small_files_are_not_broadcast(spark, capsys):
    ids = stored_for_merging(spark.range(1000), "ids")
    ids.join(ids.groupBy("id").count(), "id").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
