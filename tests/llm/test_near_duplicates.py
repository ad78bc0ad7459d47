import random

import pytest
import xxhash

from gridmart import runtime
from gridmart.llm import components, simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_by_pairs(prints, radius):
    """Smallest reachable id of every document, by comparing all pairs."""
    root = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprint_matches_plain_form():
    texts = ["", " \t\n", "One", "one TWO", "É a b\x0bc d A B C", "x " * 70000]
    assert [simhash.text_fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_groups_match_all_pairs(spark):
    draw = random.Random(3)  # texts made up for the test
    words = [str(n) for n in range(500)]
    texts = [None, "", "  ", "one two", "One  two"]
    for _ in range(15):
        base = draw.choices(words, k=draw.choice([5, 80, 400]))
        for _ in range(3):
            copy = list(base)
            copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    found = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == groups_by_pairs(prints, 3)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in found}


@pytest.mark.parametrize("crowded", [0, 2, 64])
def test_links_connect_all_close_fingerprints(spark, crowded):
    draw = random.Random(crowded)
    prints = {0, 2**63}
    for _ in range(6):
        start = draw.getrandbits(64)
        for _ in range(8):
            for _ in range(draw.randint(1, 4)):
                start ^= 1 << draw.randrange(64)
            prints.add(start)
    signed = {p - 2**64 if p >> 63 else p: p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {r.node: r.component for r in components.connected(simhash.links(table, 3, crowded)).collect()}
    want = groups_by_pairs({k: v for k, v in signed.items()}, 3)
    assert {p: found.get(p, p) for p in signed} == want


def test_no_table_passes_through_the_driver(spark, monkeypatch):
    plans, store = [], runtime.cut_lineage

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr(runtime, "cut_lineage", noted)
    docs = spark.createDataFrame([(i, f"made up text {i % 3}") for i in range(9)], "doc_id long, text string")
    noted(simhash.near_duplicates(docs))
    noted(simhash.keep_one_of_each_group(docs))
    assert sum("Join" in plan for plan in plans) > 5
    assert not [plan for plan in plans if "Broadcast" in plan]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
