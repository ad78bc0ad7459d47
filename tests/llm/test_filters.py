"""Toxicity, benchmark leaks, boilerplate lines, URL verdicts; all texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from gridmart.llm import decontamination, line_spread, toxicity, url_templates

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n))


def test_toxicity_on_held_out_texts():
    draw = random.Random(1)
    bad = ["zzloser", "zzidiot", "zzscum"]
    texts, labels = [], []
    for i in range(600):
        words = prose(draw, draw.randint(5, 300)).split()
        if i % 3 == 0:
            words.insert(draw.randrange(len(words)), draw.choice(bad) + draw.choice(["", "es", "er"]))
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.train(texts[:400], labels[:400], ["en", None] * 200)
    scores = model.scores(pa.array([*texts[400:], None, "", "  "], pa.string()))
    assert ((scores[:200] >= toxicity.CUT) == np.array(labels[400:])).mean() > 0.97
    assert (scores[200:] == scores[200]).all() and scores[200] < toxicity.CUT


def test_toxic_documents_go_and_columns_stay(spark):
    draw = random.Random(2)
    rows = [(i, prose(draw, 30) + (" zzinsult" if i % 2 else ""), None if i % 5 else "en", "s", i) for i in range(200)]
    rows += [(200, None, None, None, None), (201, "", "de", "s", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(151, None)], "doc_id long, toxic int")
    clean = toxicity.remove_toxic(docs, labels)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {*range(0, 200, 2), 200, 201}
    assert toxicity.remove_toxic(docs.limit(0), labels).count() == 0
    assert toxicity.remove_toxic(docs, labels.limit(0)).count() == 202


def test_language_thresholds_use_all_labels(spark):
    draw = random.Random(8)
    rows = []
    for i in range(4000):
        lang, word = "de" if i % 5 == 0 else "en", draw.choice(["zzscum", "gift", "", ""])
        toxic = word == "zzscum" or word == "gift" and lang == "en" and draw.random() < 0.9
        rows.append((i, f"{prose(draw, 6)} {word}", lang, int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic"), rows=400)
    gift, scum = model.scores(pa.array(["a gift", "a zzscum"]))
    assert model.thresholds["en"] <= gift < model.thresholds["de"] <= scum


def test_benchmark_items_found_whole_or_nearly(spark):
    draw = random.Random(3)
    items = [(i, prose(draw, 20 + 7 * i)) for i in range(6)] + [(6, None), (7, "too short")]
    near = items[5][1].split()
    near[3] = "changed"
    half = " ".join(items[4][1].split()[:20])
    rows = [(0, prose(draw, 200) + " " + items[0][1].upper() + ", " + prose(draw, 50)), (1, " ".join(near)),
            (2, prose(draw, 40) + " " + half + " " + prose(draw, 40)), (3, None), (4, ""), (5, items[2][1]),
            (6, items[2][1] + " " + items[3][1]), (7, prose(draw, 3000)), (8, "too short")]
    docs = spark.createDataFrame([(i, t, "e") for i, t in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaked_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 5), (5, 2), (6, 2), (6, 3)}
    first = next(r for r in found if r.doc_id == 0)
    assert rows[0][1].encode()[first.start_byte:first.end_byte].decode() == items[0][1].upper()
    clean = decontamination.remove_leaked(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {2, 3, 4, 7, 8}
    assert decontamination.leaked_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.leaked_items(docs.limit(0), benchmark).count() == 0


def test_leaks_are_found_without_ids(spark):
    draw = random.Random(7)
    named, unnamed = prose(draw, 30), prose(draw, 40)
    rows = [(None, "clean " + prose(draw, 50)), (None, named), (1, "see " + unnamed), (2, prose(draw, 50)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, named), (None, unnamed)], "item_id long, text string")
    found = decontamination.leaked_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(None, 5), (1, None)}
    kept = decontamination.remove_leaked(docs, benchmark).collect()
    assert {tuple(r) for r in kept} == {rows[0], rows[3], rows[4]}


def test_lines_of_many_sites_go_but_for_the_first(spark):
    rows = [(i, f"own {i}\n All rights reserved \n\nshared by nine" if i < 9 else f"own {i}\nAll rights reserved", "en",
             f"s{i}", 1) for i in range(10)]
    rows += [(10, None, None, None, None), (11, "", None, "s1", 0), (12, "All rights reserved", None, None, 0),
             (12, "All rights reserved", None, None, 0), *[(20 + i, "same site", None, "s1", 0) for i in range(30)]]
    docs = spark.createDataFrame(rows, DOCS)
    found = line_spread.remove_boilerplate(docs, min_sites=10).collect()
    text = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found}
    assert len(found) == len(rows)
    assert text[0] == (rows[0][1], 4, 0)
    assert text[1] == ("own 1\n\nshared by nine", 4, 1) and text[9] == ("own 9", 2, 1)
    assert text[10] == (None, 0, 0) and text[11] == ("", 1, 0) and text[12] == ("", 1, 1)
    assert text[20] == ("same site", 1, 0)
    assert line_spread.remove_boilerplate(docs.limit(0)).count() == 0


def test_urls_judged_by_rule_or_template(spark):
    rules = [url_templates.Rule("block", "net", "/"), url_templates.Rule("allow", "example.net", "/en/"),
             url_templates.Rule("block", "example.com", "/ads/x")]
    urls = ["http://A.Example.NET/en/1?q", "https://example.net/de/1", "http://example.net", "http://notexample.net/en/1",
            None, "no scheme", "x://", "http://h.org/a#b"]
    urls += [f"http://example.com/ads/{'x' if i % 10 else 'y'}{i}" for i in range(200)]
    urls += [f"http://example.com/news/{i}" for i in range(200)]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: r for r in url_templates.judge(pages, rules).collect()}
    assert len(found) == len(urls)
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(8)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/1", "net/", "block"),
        ("example.net", "", None, found[2].verdict), ("notexample.net", "/en/1", "net/", "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("h.org", "/a", None, "allow")]
    unruled = [found[8 + i] for i in range(0, 200, 10)]
    assert all(r.rule is None and r.verdict == "block" and r.template.startswith("/ads/") for r in unruled)
    assert all(found[208 + i].verdict == "allow" for i in range(200))
    assert url_templates.judge(pages.limit(0), rules).count() == 0


def test_urls_part_at_any_depth(spark):
    rules = [url_templates.Rule("block", "example.com", "/a/b/c/d/e/ads/x")]
    urls = [f"http://example.com/a/b/c/d/e/ads/{'x' if i % 10 else 'y'}{i}" for i in range(200)]
    urls += [f"http://example.com/a/b/c/d/e/news/{i}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_templates.judge(pages, rules).collect()
    assert len(found) == len(urls) and all((r.verdict == "block") == ("/ads/" in r.path) for r in found)


def test_blocked_section_leaves_other_sections_alone(spark):
    rules = [url_templates.Rule("block", "example.com", "/de/")]
    small = [f"http://m.example.com/{lang}/{i}" for lang, n in (("de", 3), ("en", 9), ("es", 1), ("fr", 12))
             for i in range(n)]
    large = [f"http://example.com/{lang}/{i}" for lang, n in (("de", 5), ("en", 400), ("es", 4), ("fr", 4))
             for i in range(n)]
    pages = spark.createDataFrame(list(enumerate(small + large)), "page_id long, url string")
    found = url_templates.judge(pages, rules).collect()
    assert len(found) == len(small + large)
    assert all((r.verdict == "block") == r.path.startswith("/de/") for r in found)


def test_pages_are_blocked_through_a_merged_folder(spark):
    rules = [url_templates.Rule("block", "example.com", f"/u/{u}0/ads/x") for u in range(1, 7)]
    urls = [f"http://example.com/u/{u}0/ads/{page}" for u in range(1, 7) for page in ["x1", "x2", "x3", "x4", "x5", "new"]]
    urls += [f"http://example.com/u/{u}/ads/{page}" for u in (7, 8) for page in ("y", "z")]  # users without a label
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_templates.judge(pages, rules).collect()
    assert {(r.template, r.verdict) for r in found} == {("/u/*/ads/*", "block"), ("/u/?/ads/*", "allow")}
    assert {r.path for r in found if r.verdict == "allow"} == {f"/u/{u}/ads/{page}" for u in (7, 8) for page in "yz"}
    few = url_templates.judge(pages.filter("url like '%/u/10/%'"), rules).filter("rule is null").collect()
    assert [r.verdict for r in few] == ["allow"]  # one user alone proves little


def test_alike_folders_merge_beside_different_ones(spark):
    rules = [url_templates.Rule("block", "example.com", f"/u/{u}/x") for u in range(10, 20)]
    rules += [url_templates.Rule("allow", "example.com", f"/u/{u}/x") for u in range(20, 30)]
    urls = [f"http://example.com/u/{u}/{page}" for u in range(10, 30) for page in ["x1", "x2", "x3", "x4", "x5", "x6", "new"]]
    urls += [f"http://example.com/{'abcdefghijkl'[i % 12]}{'abcdefghijkl'[i // 12]}/news/{i}/{p}" for i in range(120) for p in "yz"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_templates.judge(pages, rules).collect()
    assert len(found) == len(urls)
    assert {(r.template, r.verdict) for r in found if r.path.startswith("/u/")} == {("/u/*+/*", "block"), ("/u/*-/*", "allow")}
    assert {(r.template, r.verdict) for r in found if not r.path.startswith("/u/")} == {("/?/news/?/*", "allow")}


def test_sections_with_different_shares_stay_apart(spark):
    rules = [url_templates.Rule("block", "example.com", "/s/shop/x"), url_templates.Rule("allow", "example.com", "/s/blog/x")]
    urls = [f"http://example.com/s/{s}/{'x' if i % 10 else 'y'}{i}" for s in ("shop", "blog") for i in range(100)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert all((r.verdict == "block") == ("/shop/" in r.path) for r in url_templates.judge(pages, rules).collect())


def test_long_text_of_common_lines(spark):
    lines = [f"line {i % 700}" for i in range(30_000)]
    rows = [(i, "\n".join(lines[:700]), f"s{i}") for i in range(12)] + [(12, "\n".join(["own", *lines, "words"]), "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in line_spread.remove_boilerplate(docs).collect()}
    assert (found[12].text, found[12].n_removed, found[12].n_lines) == ("own\nwords", 30_000, 30_002)
    assert found[0].n_removed == 0 and found[1].text == ""


def test_text_that_holds_many_items(spark):
    draw = random.Random(12)
    items = [(i, prose(draw, 12)) for i in range(400)]
    docs = spark.createDataFrame([(1, " ".join(t for _, t in items)), (2, items[7][1])], "doc_id long, text string")
    found = decontamination.leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {*((1, i) for i in range(400)), (2, 7)}
    assert all(r.similarity == 1 for r in found)
