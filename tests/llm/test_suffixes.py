"""Removal of repeated bytes against a direct comparison of all windows on small made-up rows."""

from __future__ import annotations

import random
import tempfile
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from bazaar.llm import suffixes
from bazaar.llm.suffixes import front_coded, merge_runs, remove_repeated_bytes, run_strings, spans_of, stretches_of
from bazaar.llm.tables import stored

DOCS = "doc_id LONG, text STRING, kept STRING, anchor STRING"


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    passage = "".join(rng.choice("abcé \n") for _ in range(90))
    texts: list[str | None] = []
    for group in range(5):
        base = [rng.choice("abcdefgh ß€") for _ in range(300)]
        for copy in range(7):
            text = list(base)
            for _ in range(copy // 2):
                text[rng.randrange(300)] = rng.choice("xyz")
            texts.append("".join(text) + (passage + f"end{group}" if copy % 2 else ""))
    return [*texts, "a" * 200, "b" + "a" * 130 + "c", None, "", "short", "\0" * 60, "\0" * 70, texts[3]]


@pytest.mark.parametrize(("length", "crowd"), [(9, 4096), (50, 4096), (50, 2)])
def test_repeated_bytes_match_all_windows(spark, monkeypatch, length, crowd):
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    monkeypatch.setattr(suffixes, "MERGED", 64)
    rows = [(i, text, "x", "kept as it is") for i, text in enumerate(made_up_texts())]
    rows += [(2, "another text with the id of the third " + rows[9][1], "x", None), (None, rows[0][1], "x", None)]
    got = {(r.doc_id, r.text): r for r in remove_repeated_bytes(spark.createDataFrame(rows, DOCS).repartition(5), length).collect()}
    assert len(got) == len(rows)
    first: dict[bytes, int] = {}
    windows = [[raw[j : j + length] for j in range(len(raw) - length + 1)] for raw in ((t or "").encode() for _, t, *_ in rows)]
    for (i, *_), own in zip(rows, windows, strict=True):
        for window in own if i is not None else ():
            first[window] = min(first.get(window, i), i)
    for (i, text, *_), own in zip(rows, windows, strict=True):
        raw, found = (text or "").encode(), got[i, text]
        gone = {k for j, window in enumerate(own) if i is not None and first[window] < i for k in range(j, j + length)}
        assert (found.n_bytes, found.n_removed, bytes(found.kept)) == (len(raw), len(gone), bytes(b for k, b in enumerate(raw) if k not in gone))
        assert [(s.start, s.start + s["size"]) for s in found.spans] == list(zip(sorted(k for k in gone if k - 1 not in gone), sorted(k + 1 for k in gone if k + 1 not in gone)))


def test_stretches_hold_each_window_once_across_slices(monkeypatch):
    monkeypatch.setattr(suffixes, "SLICE", 64)
    texts = [(t or "").encode() for t in made_up_texts()]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    found = stretches_of(data, offsets, 50)
    windows = [(t, s + k) for t, s, n in zip(*(found[c].tolist() for c in ("text", "start", "windows")), strict=True) for k in range(n)]
    assert windows == [(t, s) for t, text in enumerate(texts) for s in range(len(text) - 49)]
    anchors, whole = {}, {}
    for t, s, n, anchor, bytes_id in zip(*(found[c].tolist() for c in ("text", "start", "windows", "anchor", "bytes_id")), strict=True):
        assert whole.setdefault(texts[t][s : s + n + 49], bytes_id) == bytes_id
        assert all(anchors.setdefault(texts[t][k : k + 50], anchor) == anchor for k in range(s, s + n))
    assert stretches_of(data, offsets, 50, only_anchors=True)["anchor"].tolist() == found["anchor"].tolist()


def test_stretches_of_many_texts_are_cut_in_one_block():
    texts = [f"é{i:03d}" * 20 for i in range(300)]
    spans = [[{"start": k, "windows": 1 + k} for k in range(i % 3)] for i in range(300)]
    (row, found, parts), = spans_of(pa.array(texts)[10:], pa.array(spans)[10:], 50)
    want = [(i - 10, span, texts[i].encode()[span["start"] : span["start"] + span["windows"] + 49]) for i in range(10, 300) for span in spans[i]]
    assert list(zip(row.tolist(), found.to_pylist(), parts.to_pylist(), strict=True)) == want


def test_merged_runs_are_in_order():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(1, 9))) for _ in range(rng.randrange(1, 40))) for _ in range(7)]
    merged = list(merge_runs([run_strings(shared.tolist(), rests.tolist(), raw) for shared, rests, raw in map(front_coded, runs)]))
    strings = [s for _, _, s in merged]
    assert strings == sorted(s for run in runs for s in run)
    for (_, shared, s), before in zip(merged[1:], strings, strict=False):
        assert s[:shared] == before[:shared] and (s == before or s[shared : shared + 1] != before[shared : shared + 1])
    assert list(merge_runs([])) == []


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], DOCS)).count() == 0


def test_storing_leaves_no_shuffle_files(spark):
    def shuffles() -> set[Path]:
        root = Path(spark.conf.get("spark.local.dir", tempfile.gettempdir()))
        return {f for folder in root.glob("blockmgr-*") for f in folder.rglob("shuffle_*.data")}

    before, end = shuffles(), time.monotonic() + 20
    stored(spark.range(1000).groupBy("id").count(), "counts")
    while shuffles() - before and time.monotonic() < end:  # they are deleted in the background
        time.sleep(0.1)
    assert not shuffles() - before
