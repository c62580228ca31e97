"""Mixing, packing, sharding, token counts, languages, page texts and quality rules on small made-up rows."""

from __future__ import annotations

import os
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bazaar.llm.extraction import extract_main_text, main_text, scores_from
from bazaar.llm.language import identify_languages
from bazaar.llm.mixing import mix_sources, mixed_documents
from bazaar.llm.packing import pack_documents
from bazaar.llm.quality import binomial_tail, quality_verdicts
from bazaar.llm.sharding import shard_assignments
from bazaar.llm.tokens import Coder, count_section_tokens
from corpus_pipeline import keep_known_languages, keep_one_of_near_duplicates

SCHEMA = "doc_id LONG, text STRING, source STRING, lang STRING, size STRING, bytes STRING"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"word{i} " * (1 + i * i % 90) + "\nlast, line", ("a", "b", None, "é")[i % 4], "en", "x", "y") for i in range(120)]
    rows += [(200, None, "a", None, None, None), (201, "", "b", "en", None, None), (202, "one " * 5000, "z", "en", None, None),
             (203, "a <|endoftext|> b\n<|endoftext|>", "z", "en", None, None), (None, "no id", "a", "en", None, None), (5, rows[5][1], "b", "en", "x", "y")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_mix_meets_targets(docs):
    got = mix_sources(docs).collect()
    assert len(got) == docs.count() and sorted(map(str, got)) == sorted(map(str, mix_sources(docs).collect()))
    taken, target, size = defaultdict(int), {}, Counter()
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] + 1e-6 for s in size)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words, largest = Counter(), Counter()
    whole = {(r.doc_id, r.source, r.text) for r in docs.collect()}
    for r in got:
        largest[r.source] = max(largest[r.source], r.size)
    for r in mixed.collect():
        assert (r.doc_id, r.source, r.text) in whole
        words[r.source] += len(r.text.split())
    assert all(2 * abs(words[s] - taken[s]) <= largest[s] for s in size)


def test_mix_takes_rows_that_share_an_id_on_their_own(spark):
    rows = [(i % 3 or None, f"w{i} " * (1 + i), "ab"[i % 2]) for i in range(60)]
    mixed = Counter(r.text for r in mixed_documents(spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING")).collect())
    assert max(mixed.values()) <= 2 and abs(sum(n * len(t.split()) for t, n in mixed.items()) - 1.5 * 1830) <= 60


def test_packed_pieces_rebuild_the_documents(docs, vocabulary):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json"))
    texts, found, fill = defaultdict(list), defaultdict(bytes), defaultdict(list)
    for r in docs.collect():
        texts[r.doc_id].append(b"".join(i.to_bytes(4, "little") for i in [*coder.encode(r.text or "", add_special_tokens=False).ids, 0]))
    for r in sorted(pack_documents(docs.where("doc_id <> 5"), vocabulary, 128).collect(), key=lambda r: (r.doc_id, r.start)):
        assert len(r.ids) == 4 * r.length and r.start * 4 == len(found[r.doc_id])
        found[r.doc_id] += r.ids
        fill[r.sequence_id].append((r.offset, r.length))
    assert dict(found) == {i: t[0] for i, t in texts.items() if i not in (5, None)}
    for pieces in fill.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128


def test_shards_keep_their_limit(docs):
    got = shard_assignments(docs, 2000).collect()
    assert len(got) == docs.count()
    held = defaultdict(list)
    for r in got:
        held[r.shard].append(r)
    for shard, rows in held.items():
        assert len(shard) == rows[0].depth and sum(r.bytes for r in rows) == rows[0].shard_bytes and len(rows) == rows[0].shard_rows
        assert rows[0].shard_bytes <= 2000 or len({r.doc_id for r in rows}) == 1
        assert not any(other != shard and other.startswith(shard) for other in held)


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_section_tokens_sum_to_the_text(spark, vocabulary, rule):
    rows = [(1, "Größe zählt\nund  mehr\n\n", [0, 3, 6]), (2, None, None), (3, "", [0]), (4, "abc def", [4]), (5, "a <|endoftext|>\nb", [0, 16])]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, starts ARRAY<INT>")
    for sections in (None, "starts"):
        got = defaultdict(list)
        for r in count_section_tokens(docs, vocabulary, sections, rule).orderBy("doc_id", "section").collect():
            got[r.doc_id].append(r.n_tokens)
        whole = {r.doc_id: r.doc_tokens - 1 for r in pack_documents(docs, vocabulary).collect()}
        assert {i: sum(n) for i, n in got.items()} == whole
        assert len(got[1]) == (3 if sections else 4) and got[2] == [0] and got[5] == [4, 1]


def test_languages(spark):
    words = {"xx": "kato birdo domo granda bela suno".split(), "yy": "zwrk schnitz pfropf krach stumpf".split()}
    rows = [(i, " ".join(words[lang][(i + k * k) % len(words[lang])] for k in range(5 + i % 60)), lang)
            for i in range(200) for lang in words]
    rows += [(900, None, "xx"), (901, "12 !?", "yy"), (902, "", None)]
    got = identify_languages(spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING"), F.col("doc_id") % 4 != 2).collect()
    want = Counter((i, lang if t and any(map(str.isalpha, t)) else "und") for i, t, lang in rows)
    assert sum((Counter((r.doc_id, r.lang_pred) for r in got) & want).values()) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in got) and {r.lang_pred for r in got if r.doc_id >= 900} == {"und"}
    unlabelled = spark.createDataFrame([(1, "text", None)], "doc_id LONG, text STRING, lang STRING")
    assert identify_languages(unlabelled).first().lang_pred == "und"


def test_stages_keep_rows_without_or_with_repeated_ids(spark):
    rows = [(1, "one two three", "en"), (1, "12", "en"), (None, "four five six", "en"), (None, "four five six", None), (None, None, "en"), (2, "seven", "en"),
            (2, "seven", "en"), (3, "One two three", "en")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")

    def kept(stage):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        return Counter(map(tuple, found.collect()))

    assert kept(keep_known_languages) == Counter((*r[:2], "en") for r in rows if r[1] not in (None, "12"))
    assert kept(keep_one_of_near_duplicates) == Counter([rows[0], *rows[2:6]])


def test_language_stage_uses_the_prediction(spark):
    words = {"xx": "kato birdo domo granda bela suno", "yy": "zwrk schnitz pfropf krach stumpf", "zz": "ñandú año señal niño caña", "ww": "ghlm qorv wuxa jyph hixt"}
    rows = [(i, " ".join(text.split()[(i + k * k) % 5] for k in range(30)), lang) for i in range(150) for lang, text in words.items()]
    rows += [(900, "birdo domo granda kato " * 9, None), (901, "人人生而自由，在尊严和权利上一律平等。" * 9, None), (902, "krach", None)]
    found = keep_known_languages(spark, spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING"), "").collect()
    assert {r.doc_id: r.lang for r in found if r.doc_id >= 900}[900] == "xx" and {r.doc_id for r in found if r.doc_id >= 900} == {900, 902}
    assert Counter(map(tuple, found)) >= Counter(rows[:600])


def test_page_texts(spark):
    article = "<h1>Title</h1><p>First &amp; <b>bold</b>\n text<br>here.<div class='ad-box'>Buy this now</div><ul><li>One</li><li>Two</li></ul>"
    around = ("<html><head><title>No</title><script>var a='</p><p>x';</script></head><body class='comments-open'><nav><a href='>'>Menu</a></nav>"
              "<div class='cookie-notice'><p>We use cookies</p></div>{}<section id=comments><p>Nice article, I liked it a lot</p></section>"
              "<footer><p>Imprint and many more words of no interest</p></footer>")
    want = "Title\n\nFirst & bold text here.\n\nOne\n\nTwo"
    rows = [(1, "u", around.format(f"<article>{article}</article>")), (2, "u", around.format(f"<div>{article}</div>")), (3, None, None), (4, "u", ""),
            (5, "u", "<nav>Menu"), (6, "u", "plain words")] + [(i, "u", around.format(f"<article><h1>A</h1><p>Text {i}</p></article>")) for i in range(10, 40)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")).collect()}
    assert got[1] == want and got[2] == want and got[3] == got[4] == got[5] == "" and got[6] == "plain words" and got[12] == "A\n\nText 12"


def test_page_texts_inside_wrappers(spark):
    page = ("<html><body><nav>Menu</nav>{}<h1>Title</h1><p>Some text of the article</p><div class='overflow-hidden'><p>More of it</p></div>"
            "<p style='display: none'>Unseen</p><p hidden>Unseen</p><p aria-hidden='true'>Unseen</p><div class='sidebar'><p>Other pages</p></div>{}")
    marked = "<nav>Menu</nav><article><h1>A</h1><p>Text of the page</p><div class='discussion'><p>What it means for us all</p></div></article><footer>Imprint</footer>"
    wrappers = ["<div class='has-sidebar'>", "<div class='overflow-hidden'>", "<form action='/'>", "<div style='overflow:hidden'>", "<div>"]
    rows = [(i, "u", page.format(w, f"</{w[1:].split()[0].strip('>')}>")) for i, w in enumerate(wrappers)]
    rows += [(i, "u", marked) for i in range(100, 1100)] + [(50, "u", "<h1>B</h1><p>First</p><div class='discussion'><p>Second</p></div>")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")).collect()}
    assert {got[i] for i in range(len(wrappers))} == {"Title\n\nSome text of the article\n\nMore of it"}
    assert got[50] == "B\n\nFirst\n\nSecond" and got[100] == "A\n\nText of the page\n\nWhat it means for us all"


def test_page_texts_are_not_taken_from_menus(spark):
    page = "<html><body><ul class='{0}' id='{0}'><li><a href='/'>Home</a></li><li><a href='/a'>All pages</a></li></ul><div><h1>Title</h1><p>Text of the page, not short</p></div></body></html>"
    marks = ["<div role='main'>", "<div itemprop=articleBody>", "<main>"]
    rows = [(i, "u", page.format(name)) for i, name in enumerate(("main-menu", "main-nav", "article-list"))]
    rows += [(10 + i, "u", f"<nav>Menu</nav>{mark}<p>Marked text</p></{mark[1:].split()[0].strip('>')}><p>After it</p>") for i, mark in enumerate(marks)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")).collect()}
    assert all("Title\n\nText of the page, not short" in got[i] for i in range(3)), got
    assert {got[10 + i] for i in range(3)} == {"Marked text"}


@pytest.mark.parametrize("unclosed", ["<div ", "<a href='x", '<p class="a">', "<form><b ", "<i>", "</x>", '<div class="c{}">', "<!-- ", "<"])
def test_broken_pages_are_read_in_one_pass(unclosed):
    page = "<p>Start of the text</p>" + "".join(unclosed.format(i) for i in range(1_000_000 // len(unclosed)))
    began = time.monotonic()
    assert main_text(page, scores_from({})).startswith("Start of the text")
    assert time.monotonic() - began < 20


def test_long_white_space_is_encoded(vocabulary):
    from tokenizers import Tokenizer

    whole, coder = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json")), Coder(vocabulary)
    for space in (" " * 1_000_000, "\n" * 1_000_000, " \n\t\u3000" * 5000):
        for text in (f"a{space}b c", f"a{space}", f"{space}<|endoftext|>{space}, x", f"a {space}1{space}\n"):
            assert coder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_quality_rules_certify_only_with_enough_labels(spark):
    good = [(i, " ".join(f"w{i * k % 9973}" for k in range(1, 80)), "en") for i in range(1, 3001)]
    bad = [(i, " ".join(f"w{i * k % 9973}#" for k in range(1, 80)), lang) for i in range(5000, 5010) for lang in ("en", None)]
    rows = [*good, *bad, (9000, None, "en"), (9001, "too short", "en"), (9002, "again and again " * 30, "en")]
    labels = spark.createDataFrame([(i, 1) for i, _, _ in good] + [(5000, 0), (None, 1), (1, None)], "doc_id LONG, quality INT")
    got = quality_verdicts(spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING"), labels).collect()
    kept = Counter((r.doc_id // 1000, r.base_failed, r.kept) for r in got)
    assert kept[(5, False, False)] == 10 and kept[(5, False, True)] == 10  # no labels without a language
    assert kept[(9, True, False)] == 3 and sum(n for (k, _, ok), n in kept.items() if k < 4 and ok) == 3000
    assert abs(binomial_tail(1, 3, 0.5) - 0.5) < 1e-12


def test_quality_rules_share_the_risk(spark):
    sizes = {"a": 220, "b": 220, "c": 220, "d": 210}
    good = [(1000 * n + i, " ".join(f"w{i * k % 9973}" for k in range(1, 80)), lang)
            for n, (lang, size) in enumerate(sizes.items()) for i in range(1, size + 1)]
    bad = [(9000 + n, " ".join(f"w{k}#" for k in range(80)), lang) for n, lang in enumerate(sizes)]
    labels = spark.createDataFrame([(i, 1) for i, _, _ in good], "doc_id LONG, quality INT")
    got = quality_verdicts(spark.createDataFrame(good + bad, "doc_id LONG, text STRING, lang STRING"), labels).where("NOT base_failed").collect()
    assert {r.doc_id: r.kept for r in got if r.doc_id >= 9000} == {9000: False, 9001: False, 9002: False, 9003: True}
    assert sum(r.kept for r in got if r.doc_id < 9000) == len(good)


def test_empty_tables(spark, vocabulary):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs).count() == pack_documents(docs, vocabulary).count() == shard_assignments(docs).count() == 0
    assert identify_languages(docs).count() == count_section_tokens(docs, vocabulary).count() == 0
    assert quality_verdicts(docs, spark.createDataFrame([], "doc_id LONG, quality INT")).count() == 0
    assert extract_main_text(spark.createDataFrame([], "page_id LONG, url STRING, html STRING")).count() == 0
