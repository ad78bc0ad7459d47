"""Mixing, vector search, web archives and preference pairs; all rows are made up for the tests."""

import hashlib
import random

import pytest

from gridmart import runtime
from gridmart.llm import archives, mixing, preferences, vector_search


def test_water_fill_caps_and_redistributes(spark):
    rows = [("a", 10, 3), ("b", 100, 1), ("c", 200, 2), (None, 0, 3), ("e", 50, 0)]
    sources = spark.createDataFrame(rows, "source string, source_size long, weight int")
    target = {r.source: r.target for r in mixing.water_fill(sources, 320).collect()}
    assert target == pytest.approx({"a": 20, "b": 100, "c": 200, None: 0, "e": 0})
    full = {r.source: r.target for r in mixing.water_fill(sources, 10_000).collect()}
    assert full == {"a": 20, "b": 200, "c": 400, None: 0, "e": 0}


def test_mix_meets_its_targets(spark):
    draw = random.Random(4)
    rows = [(i, "w " * int(draw.paretovariate(1) * 5), draw.choice(["x", "x", "x", "y", None]), 9) for i in range(900)]
    rows += [(900, None, "x", 0), (901, "", "y", 0), (901, "", "y", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long").drop("size")
    weights = spark.createDataFrame([("x", 1), ("y", 3), (None, 2)], "source string, weight int")
    found = mixing.mix(docs, weights, 1.5).collect()
    assert len(found) == len(rows) and sorted(found) == sorted(mixing.mix(docs, weights, 1.5).collect())
    for source in ("x", "y", None):
        own = [r for r in found if r.source == source]
        assert sum(r.repeats * r.size for r in own) == pytest.approx(own[0].target, rel=0.02)
        assert all(0 <= r.repeats <= 2 for r in own)
    assert mixing.mix(docs.limit(0), weights, 1.5).count() == 0


def test_top_k_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", (60, 60))
    monkeypatch.setattr(vector_search, "QUERY_BLOCK_ROWS", 20)
    draw = random.Random(5)
    rows = [(i, [draw.randint(-90, 90) for _ in range(8)]) for i in range(300)]
    rows += [(i, [7] * 8) for i in range(300, 400)]
    odd = [(400, None), (401, []), (402, [1, None]), (403, [1, 2])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "id long, vector array<long>, score int")
    found = {}
    for r in vector_search.top_k(table.filter("id % 10 = 0"), table, 5).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for q, v in rows[::10]:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)[:5]
        assert sorted(found.pop(q)) == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert not found
    few = vector_search.top_k(table.filter("id < 3"), table.filter("id < 3"), 5)
    assert few.count() == 6 and vector_search.top_k(table.limit(0), table, 5).count() == 0


def test_archives_round_trip(spark):
    big, other = "é" * 60 + "\r\n\r\nWARC/1.1\r\n", "<p>" * 50
    rows = [(5, "http://b.org/x y", big), (3, "http://a.org/", big), (9, None, big), (1, "http://a.org/", other),
            (2, "http://b.org/\r\nInjected: 1", "short"), (4, "u", "short"), (6, "http://a.org/", None), (7, "", "")]
    pages = spark.createDataFrame([(i, u, h, "x") for i, u, h in rows],
                                  "page_id long, url string, html string, digest string")
    folder = runtime.new_run_dir(spark, "archives-test")
    archives.write_archives(pages.repartition(3), folder)
    index = archives.merged_index(archives.capture_runs(spark, folder)).collect()
    found = {int(r.record_id): r for r in index}
    assert len(index) == len(rows)
    for page, _, html in rows:
        payload, row = (html or "").encode(), found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = html == big and page != 3
        assert (row.record_type, row.refers_to) == (("revisit", "3") if revisit else ("response", None))
    order = [(r.url_key, r.captured_at, r.record_id) for r in index]
    assert order == sorted(order)


def test_pages_without_id_are_archived(spark):
    big, other = "b" * 200, "o" * 200
    rows = [(None, "http://a.org/", big), (4, "http://a.org/", big), (None, "http://a.org/", other),
            (None, "http://a.org/", other), (None, None, None)]
    folder = runtime.new_run_dir(spark, "archives-test")
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), folder)
    index = archives.merged_index(archives.capture_runs(spark, folder)).collect()
    digest = {html: hashlib.sha256((html or "").encode()).hexdigest() for _, _, html in rows}
    assert sorted((r.record_id or "", r.record_type, r.refers_to or "", r.payload_digest) for r in index) == sorted([
        ("", "revisit", "4", digest[big]), ("4", "response", "", digest[big]), ("", "response", "", digest[other]),
        ("", "response", "", digest[other]), ("", "response", "", digest[None])])


def test_loser_tree_merges_any_runs():
    draw = random.Random(6)
    for k in (0, 1, 2, 3, 7, 16):
        runs = [sorted((draw.randint(0, 20),) for _ in range(draw.randint(0, 9))) for _ in range(k)]
        assert list(archives.LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_preferences_share_their_prompt(spark):
    turns = [("user", "Hi"), ("assistant", "Hello"), ("user", "More <|im_end|>"), ("assistant", "Yes")]
    rejected = [*turns[:3], ("assistant", "No"), ("user", "Why")]
    rows = [(1, turns, rejected), (2, turns, turns), (3, None, turns[:1]), (4, [("user", None)], [(None, "")])]
    kind = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame([(i, a, b, 0) for i, a, b in rows],
                                  f"conv_id long, chosen {kind}, rejected {kind}, prompt int")
    found = {r.conv_id: r for r in preferences.format_pairs(pairs).collect()}
    assert found[1].prompt_turns == 3 and found[1].prompt.endswith("<|im_start|>user\nMore < |im_end|><|im_end|>\n")
    assert [tuple(s) for s in found[1].chosen] == [("<|im_start|>assistant\n", False), ("Yes<|im_end|>\n", True)]
    assert [s.trained for s in found[1].rejected] == [False, True, False, False]
    assert (found[2].prompt_turns, found[2].chosen, found[2].rejected) == (4, [], [])
    assert (found[3].prompt, found[3].chosen, len(found[3].rejected)) == ("", [], 2)
    assert found[4].prompt_turns == 1
    assert preferences.format_pairs(pairs.limit(0)).count() == 0


def test_turns_become_conversations(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (2, None, None, None)]
    found = preferences.conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("user", "a"), ("assistant", "b")], 2: [("user", "")]}
