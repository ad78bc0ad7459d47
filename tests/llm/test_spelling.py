import random
import re
from collections import Counter

from gridmart.llm import spelling


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts):
    """Word, form, root and counts by comparing all pairs of words."""
    runs = (r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter("".join(c.lower() if c <= "Z" else c for c in r) for r in runs)
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def test_variants_match_all_pairs(spark):
    draw = random.Random(8)  # words made up for the test, with repeated letters and accents
    texts = [None, "", " 12 ", "Kürzere Wörter", "DON'T", "aaaaaaa aaaaaaaa aaaaaaaaa AAAAAAA aaaaaaaa aaaaaaaaa"]
    texts += [" ".join(["abcdefghijk"[:7 + k]] * 2 * 11**k) for k in range(4)]  # a chain of forms
    bases = ["".join(draw.choices("aabé", k=draw.randint(6, 9))) for _ in range(12)]
    for base in bases:
        texts += [base] * draw.choice([2, 30, 400])
        for _ in range(4):
            at, letter = draw.randrange(len(base) + 1), draw.choice("abÉéÿ")
            changed = draw.choice([base[:at] + base[at + 1:], base[:at] + letter + base[at:],
                                   base[:at] + letter + base[at + 1:]])
            texts += [f"{changed}, {changed.upper() if changed.isascii() else changed}!"] * draw.choice([1, 1, 20])
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, n long, word string")
    found = spelling.group_variants(docs).collect()
    want = plain_variants(texts)
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).count() == 0
