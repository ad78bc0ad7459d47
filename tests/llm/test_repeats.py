"""Repeated passages against a search of every string of every text."""

import hashlib
import random

import numpy as np
import pytest

from gridmart.llm import repeats


def by_search(rows, length):
    seen, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = True
            seen.setdefault(data[at:at + length], (doc, at))
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(data) else 0
        out[doc] = (len(data), int(gone.sum()), spans, hashlib.sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).hexdigest())
    return out


def made_up_texts(seed):
    """Random texts for the test, with shared passages, near copies, exact copies, and periodic text."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abé ") for _ in range(draw.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (15, 22, 40, 90)]
    rows = [None, "", "x", "ab" * 300, "a" * 250, text(3000)]
    for _ in range(40):
        rows.append(text(draw.randint(0, 60)) + draw.choice(shared) + text(draw.randint(0, 40)) + draw.choice(shared))
    for _ in range(12):
        copy = draw.choice(rows[5:])
        at = draw.randint(0, len(copy))
        rows.append(draw.choice([copy, copy[:at] + "é!" + copy[at + 1:], copy[at:]]))
    draw.shuffle(rows)
    return [(i * 3, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("seed, crowded", [(1, 400), (2, 3)])
def test_same_as_searching_every_string(spark, monkeypatch, seed, crowded):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, id int")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
             for r in repeats.remove_repeats(docs, crowded=crowded).collect()}
    assert found == by_search(rows, repeats.LENGTH)


def test_repeated_rows_and_missing_ids_lose_nothing_unique(spark):
    rows = made_up_texts(7)[:40]
    late = sorted({t or "" for _, t in rows[30:]})  # these come without an id: last, in order of their text
    rows = rows[:30]
    want = by_search([*rows, *((1000 + i, t) for i, t in enumerate(late))], repeats.LENGTH)
    given = [*rows, *rows[:20], *((None, t) for t in late), (None, late[-1])]
    found = repeats.remove_repeats(spark.createDataFrame(given, "doc_id long, text string")).collect()
    digest = lambda r: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
    assert len(found) == len(given)
    assert {(r.doc_id, digest(r)) for r in found} == {(None if d >= 1000 else d, v) for d, v in want.items()}


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_in_pieces():
    data = np.frombuffer(bytes(random.Random(5).choice(b"abcd") for _ in range(5000)), np.uint8)
    start, strings, *_ = repeats.stretches(data, np.array([1200, 1250, 5000]))
    covered = sorted(s + k for s, n in zip(start, strings) for k in range(n))
    assert covered == [*range(0, 1101), *range(1250, 4901)]
