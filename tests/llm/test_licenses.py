import itertools
import re

import pytest

from gridmart.llm import licenses


def plain_places(text, phrases):
    """Places of phrases, by comparing them at every word."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), sorted((i, label) for i in range(len(words)) for phrase, label in phrases.items()
                              if words[i:i + len(phrase.split())] == phrase.split())


TEXTS = [
    None, "", " .,\n", "MIT License", "mit\nLICENSE, mit license mit licenses", "É GNU  General-Public_License mit",
    "permit license", "cc by cc by-nc 4.0", "Apache License" * 3, "x " * 50000 + "CC/BY", "gnu general public licensé",
]


def test_places_match_plain_form(spark):
    phrases = {**licenses.PHRASES, "license mit": "odd", "by": "by"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, labels string")
    found = {r.doc_id: r.s for r in docs.select("doc_id", licenses.scan("text", phrases).alias("s")).collect()}
    for i, text in enumerate(TEXTS):
        assert (found[i].n_words, sorted(tuple(p) for p in found[i].places)) == plain_places(text, phrases)
        assert {p.label for p in found[i].places} <= set(found[i].labels)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(licenses.scan("text")).count() == 0


def scan(text):
    found = licenses.scan_text(text.encode())
    return found["labels"], found["restriction"]


@pytest.mark.parametrize("text, labels, restriction", [
    ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc-4.0"], 1.0),
    ("Under the MIT License or the GNU General Public License, version 3.", ["gpl", "gpl-3.0", "mit"], 0.25),
    ("Under the MIT License. The GNU General Public License, version 3.", ["gpl", "gpl-3.0", "mit"], 0.75),
    ("# SPDX-License-Identifier: (BSD-3-Clause OR GPL-2.0-only) AND MPL-2.0\nand MIT",
     ["bsd-3-clause", "gpl-2.0-only", "mpl-2.0"], 0.5),
    ("License: GPL-2.0 WITH Classpath-exception-2.0.", ["classpath-exception-2.0", "gpl-2.0"], 0.5),
    ("License: the usual one", [], 0.0),
    ("license: )( or and", [], 0.0),
])
def test_expressions_in_texts(text, labels, restriction):
    assert scan(text) == (labels, restriction)


class Level(float):
    """A restriction whose ``&`` and ``|`` combine as ``and`` and ``or`` should."""

    def __and__(self, other):
        return max(self, other)

    def __or__(self, other):
        return min(self, other)


def test_parser_matches_python_precedence():
    levels = {"cc0": Level(0), "mit": Level(0.25), "mpl": Level(0.5), "gpl": Level(0.75)}
    for a, b, c in itertools.product(levels, repeat=3):
        for form in (f"{a} and {b} or {c}", f"{a} or {b} and {c}", f"( {a} or {b} ) and {c}", f"{a} and ( {b} or {c} )"):
            assert licenses.evaluate(form.split()) == eval(form.replace("and", "&").replace("or", "|"), levels.copy())
