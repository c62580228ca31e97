"""Filter orders and vocabulary differences against direct counts on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa

from bazaar.llm.divergence import block_terms, source_divergence
from bazaar.llm.filter_audit import audit_filter_orders
from bazaar.llm.words import word_blocks

DOCS = "doc_id LONG, text STRING, lang STRING, source STRING, part STRING, chunk STRING"


def failed_filters(rows: list[tuple], at: int) -> set[str]:
    doc_id, text = rows[at][0], rows[at][1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)
    fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}
    return {name for name, failed in fails.items() if failed}


def test_filter_orders_match_a_replay(spark):
    rng = random.Random(4)
    rows = []
    for i in range(150):
        words = [f"w{rng.randrange(40 if i % 3 else 4000)}" for _ in range(rng.choice((20, 199, 200, 260)))]
        text = " ".join(words) + rng.choice(("", "#", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3, " É"))
        rows.append((i, rows[rng.randrange(i)][1] if i % 4 == 1 else text, ("en", "de", None)[i % 3]))
    rows += [(200, None, "en"), (201, "", None), (3, rows[3][1], "en"), (3, "other", "en"), (None, rows[5][1], "en"), (None, None, "xx")]
    rows = [(*r, "s", "p", "c") for r in rows]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 202, 3)] + [(6, 1, None), (None, 1, 1)]
    got = audit_filter_orders(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id LONG, quality INT, toxic INT")).collect()

    want, credit = defaultdict(lambda: [0] * 6), Counter()
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    for at, (doc_id, _, lang, *_) in enumerate(rows):
        failed = failed_filters(rows, at)
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                removed = not gone and name in failed
                counts = (not gone and name not in failed, removed, gone and name in failed, failed == {name}, removed and doc_id in good, removed and doc_id in toxic)
                credit[lang or "", name] += removed
                gone |= removed
                key = (lang or "", order, step)
                want[key] = [a + b for a, b in zip(want[key], counts, strict=True)]
    assert len(got) == len(want) == 600 * 4
    for r in got:
        assert list(r)[3:] == [*want[r.part, r.filter_order, r.step], credit[r.part, r.filter_order[r.step - 1]]]


def test_vocabularies_match_direct_counts(spark):
    rng = random.Random(5)
    ends = ("", ",", ".", "-x", ")(Größe", " and", "'s")
    rows = [(i, " ".join(rng.choice(("Word", "word", "t"))[: 4] + "abcdefgh"[min(7, int(rng.expovariate(0.5)))] + rng.choice(ends) for _ in range(rng.randrange(12))),
             ("en", "de", None)[i % 3], ("a", "b", "é", None)[i % 4 if i % 7 else 0]) for i in range(240)]
    rows += [(None, None, "en", "a"), (5, "Word5 word5", "en", "a"), (5, "Word5 word5", "en", "a"), (900, "", "zz", "only"), (901, None, "en", "silent"), (902, "x " * 9000, "en", "b")]
    rows = [(*r, "p", "c") for r in rows]
    got = {(r.lang, r.source, r.part, r["rank"]): (r["item"], r["value"]) for r in source_divergence(spark.createDataFrame(rows, DOCS), 12, 4).collect()}

    texts, n = defaultdict(Counter), defaultdict(Counter)
    groups = {(lang or "", source or "") for _, _, lang, source, *_ in rows}
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        texts[lang or ""].update(set(terms))
        n[lang or "", source or ""].update(terms)
        n[lang or ""].update(terms)
    kept = {lang: [t for t, held in texts[lang].items() if held >= 12] for lang, _ in groups}
    want = {}

    def shares(group, lang):
        total = sum(n[group][t] for t in kept[lang]) + 5 * len(kept[lang])
        return {t: 1 + 10**9 * (n[group][t] + 5) // total for t in kept[lang]}

    for lang, source in groups:
        own, usual = shares((lang, source), lang), shares(lang, lang)
        pairs = [(-sum(abs(p - q) for p, q in zip(own.values(), shares((lang, s), lang).values(), strict=True)), s)
                 for of, s in groups if of == lang and s != source]
        terms = sorted((usual[t] - own[t], t) for t in own if n[lang, source][t] and own[t] > usual[t])[:4]
        for part, found in (("pair", sorted(pairs)), ("term", terms)):
            want |= {(lang, source, part, rank): (item, -value) for rank, (value, item) in enumerate(found, 1)}
    assert got == want and any(k[2] == "term" for k in want)


def test_documents_with_a_term_are_counted_over_all_its_chunks():
    texts = pa.array(["skipped", "Word word, (word) x", "", "word's É-é É", None, "x x", "WORD", "12 !?"])[1:]
    (_, words), = word_blocks(texts)
    term, text, n, docs = block_terms(words, np.array([1, 0, 0, 1, 1, 1, 0]))
    got = {(t, int(text[i]) in (0, 3, 4, 5)): (int(n[i]), int(docs[i])) for i, t in enumerate(term.to_pylist())}
    assert len(term) == len(got)
    assert got == {("word", True): (4, 2), ("x", True): (3, 2), ("word", False): (1, 1), ("s", False): (1, 1), ("É", False): (2, 1), ("é", False): (1, 1)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert source_divergence(docs).count() == 0
    assert audit_filter_orders(docs, spark.createDataFrame([], "doc_id LONG, quality INT, toxic INT")).count() == 0
