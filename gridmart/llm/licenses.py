"""License scan: which licenses a text names, and how far together they restrict its reuse.

An Aho-Corasick automaton finds notice phrases over the text's words, another one identifier tags
(``SPDX-License-Identifier: MIT OR GPL-2.0-only``) over the text itself. Notices joined by and, or or
with ("the MIT License or the Apache License") form an expression, as do the identifiers behind a tag.
A shunting-yard parser evaluates each: a choice restricts as its mildest side, a combination as its
strictest, and an exception takes a step off.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases whose places are reported, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# How far a family of licenses restricts reuse: 0 not at all, 0.25 notices must stay, 0.5 changed files
# must be shared, 0.75 whole works must be shared, 1 some uses are forbidden.
RESTRICTION = {
    "0bsd": 0.0, "agpl": 0.75, "apache": 0.25, "artistic": 0.25, "bsd": 0.25, "bsl": 0.25, "cc-by": 0.25,
    "cc-by-nc": 1.0, "cc-by-nd": 1.0, "cc-by-sa": 0.75, "cc0": 0.0, "cddl": 0.5, "epl": 0.5, "eupl": 0.75,
    "gpl": 0.75, "isc": 0.25, "lgpl": 0.5, "licenseref": 1.0, "mit": 0.25, "mpl": 0.5, "unlicense": 0.0, "zlib": 0.25,
}

# Notice phrases and the identifier each stands for.
NOTICES = {
    "apache license": "apache", "apache license version 2 0": "apache-2.0", "boost software license": "bsl-1.0",
    "bsd 2 clause": "bsd-2-clause", "bsd 3 clause": "bsd-3-clause", "bsd license": "bsd", "cc by": "cc-by",
    "cc by 4 0": "cc-by-4.0", "cc by nc": "cc-by-nc", "cc by nc 4 0": "cc-by-nc-4.0", "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa", "cc by nd": "cc-by-nd", "cc by sa": "cc-by-sa", "cc by sa 4 0": "cc-by-sa-4.0",
    "cc0": "cc0-1.0", "eclipse public license": "epl", "gnu affero general public license": "agpl",
    "gnu general public license": "gpl", "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0", "gnu lesser general public license": "lgpl",
    "isc license": "isc", "mit license": "mit", "mozilla public license": "mpl",
    "mozilla public license version 2 0": "mpl-2.0", "unlicense": "unlicense", "zlib license": "zlib",
}
TAGS = ("spdx-license-identifier:", "license-expression:", "license:", "licence:")

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_FILLERS = {"a", "both", "either", "of", "terms", "the", "under"}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+-]*)")
# ASCII letters (lower-cased), digits and all other characters beyond ASCII form words.
_WORDS = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_RESULT = pa.struct([
    ("n_words", pa.int64()), ("places", pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
    ("labels", pa.list_(pa.string())), ("restriction", pa.float64())])
_SQL_TYPE = ("n_words bigint, places array<struct<word: bigint, label: string>>, labels array<string>, "
             "restriction double")


def restriction(identifier: str) -> float | None:
    """How far a license restricts reuse, by the longest family its name begins with; None if unknown."""
    parts = identifier.split("-")
    families = ("-".join(parts[:n]) for n in range(len(parts), 0, -1))
    known = next((f for f in families if f in RESTRICTION), None)
    return None if known is None else max(RESTRICTION[known], 1.0 if parts[:2] == ["cc", "by"] and "nc" in parts else 0.0)


def evaluate(tokens: list[str]) -> float:
    """How far an expression of identifiers, and, or, with and brackets restricts reuse.

    ``with`` binds tighter than ``and``, that tighter than ``or``. Brackets left open close at the end.
    """
    values: list[float] = []
    waiting: list[str] = []

    def reduce_to(level: int) -> None:
        while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= level:
            operator, right, left = waiting.pop(), values.pop(), values.pop()
            values.append({"or": min(left, right), "and": max(left, right), "with": max(0.0, left - 0.25)}[operator])

    for token in tokens:
        if token == "(":
            waiting.append(token)
        elif token == ")":
            reduce_to(0)
            waiting.pop()
        elif token in _PRECEDENCE:
            reduce_to(_PRECEDENCE[token])
            waiting.append(token)
        else:
            values.append(restriction(token) or 0.0)
    while waiting:
        reduce_to(0)
        if waiting:
            waiting.pop()
    return values[0]


def tagged_expression(text: str, at: int) -> list[str]:
    """The longest well-formed expression that begins at ``at`` and stays on its line."""
    tokens: list[str] = []
    whole = depth = 0
    operand = True  # whether an identifier must come next
    while match := _TOKEN.match(text, at):
        token, at = match[1], match.end()
        if operand:
            if token == "(":
                depth += 1
            elif token in _PRECEDENCE or token == ")":
                break
            elif restriction(token := token.rstrip(".")) is None and tokens[-1:] != ["with"]:
                break
            else:
                operand = False
        elif token == ")" and depth:
            depth -= 1
        elif token in _PRECEDENCE:
            operand = True
        else:
            break
        tokens.append(token)
        whole = whole if operand else len(tokens)
    return tokens[:whole]


def notice_expressions(words: str, notices: list[tuple[int, int, str]]) -> Iterator[list[str]]:
    """Notices ``(start, end, identifier)`` in text order, joined where only a connective lies between."""
    tokens: list[str] = []
    last = 0
    for start, end, identifier in notices:
        between = words[last:start].split() if tokens and start - last < 64 else []
        connectives = [w for w in between if w in _PRECEDENCE]
        if len(connectives) == 1 and _FILLERS.issuperset(w for w in between if w not in _PRECEDENCE):
            tokens.append(connectives[0])
        elif tokens:
            yield tokens
            tokens = []
        tokens.append(identifier)
        last = end
    if tokens:
        yield tokens


@lru_cache
def _automata(phrases: tuple[tuple[str, str], ...]) -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    asked, notices, tags = dict(phrases), ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase in {*asked, *NOTICES}:
        notices.add_word(f" {phrase} ", (len(phrase), asked.get(phrase), NOTICES.get(phrase)))
    for tag in TAGS:
        tags.add_word(tag, tag)
    notices.make_automaton()
    tags.make_automaton()
    return notices, tags


def scan_text(text: bytes, phrases: Mapping[str, str] = PHRASES) -> dict:
    """The scan of one UTF-8 text, as ``scan`` returns it."""
    finder, tags = _automata(tuple(phrases.items()))
    words = b" " + re.sub(b"  +", b" ", text.translate(_WORDS)).strip(b" ") + b" "
    n_words = words.count(b" ") - 1 if len(words) > 2 else 0
    words = words.decode("utf-8", "replace")
    found = sorted((end - size, -size, label, notice) for end, (size, label, notice) in finder.iter(words))

    places, notices, before, last = [], [], 0, 1
    for start, size, label, notice in found:
        before, last = before + words.count(" ", last, start), start
        if label:
            places.append({"word": before, "label": label})
        if notice and (not notices or start >= notices[-1][1]):  # the longest notice at a place counts
            notices.append((start, start - size, notice))
    expressions = list(notice_expressions(words, notices))
    lowered = text.translate(_LOWER).decode("utf-8", "replace")
    expressions += filter(None, (tagged_expression(lowered, end + 1) for end, _ in tags.iter(lowered)))
    named = {t for tokens in expressions for t in tokens if t not in _PRECEDENCE and t not in "()"}
    return {"n_words": n_words, "places": places, "labels": sorted(named | {p["label"] for p in places}),
            "restriction": max(map(evaluate, expressions), default=0.0)}


def scan(text: Column | str, phrases: Mapping[str, str] = PHRASES) -> Column:
    """Licenses of a text column, as a struct.

    ``n_words`` counts its words; ``places`` lists every place of one of the ``phrases`` (lower-case words
    with single spaces), as word number from 0 and label; ``labels`` are those labels and all identifiers
    found by notice or tag, distinct and sorted; ``restriction`` is that of the strictest expression, from
    0 (no license, or a free one) to 1. NULL counts as empty and gives 0 words, no labels and 0.
    """

    @F.arrow_udf(_SQL_TYPE)
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(t.as_buffer().to_pybytes() if t.is_valid else b"", phrases)
                         for t in texts.cast(pa.binary())], _RESULT)

    return scanned(text)
