"""Licences of documents, from notice phrases and from tagged licence expressions.

An Aho-Corasick automaton finds all phrases in the words of a text in one pass, tags of licence
expressions among them.  An expression such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND
BSD-3-Clause`` is evaluated by a shunting-yard parser: of alternatives the mildest licence counts, of
licences that apply together the strictest, and an exception makes its licence one grade milder.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.text import text_slices

# Phrases of which every place is counted, and their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc"}
# Further notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu general public license": "gpl",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved"}
TAGS = ("spdx license identifier", "license expression")
TAGGED = re.compile(r"(?:spdx-license-identifier|license-expression)\s*:[ \t]*([^\r\n]*)", re.I)

# How much licences restrict reuse, by the start of their label; others count as UNKNOWN.
GRADES = (0.0, 0.25, 0.5, 0.75, 1.0)
STRICTNESS = {
    "mit": 0.0, "apache": 0.0, "bsd": 0.0, "0bsd": 0.0, "isc": 0.0, "zlib": 0.0, "unlicense": 0.0, "cc0": 0.0,
    "public-domain": 0.0, "cc-by": 0.0, "lgpl": 0.25, "mpl": 0.25, "epl": 0.25, "cc-by-sa": 0.25,
    "gpl": 0.5, "agpl": 0.5, "cc-by-nc": 0.75, "cc-by-nd": 0.75, "all-rights-reserved": 1.0}
UNKNOWN = 0.5

_SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_TOKEN = re.compile(r"\s*([()]|[a-z0-9][a-z0-9.+:-]*)", re.I)
_BINDS = {"or": 1, "and": 2, "with": 3}


def licence_label(name: str) -> str:
    """A licence identifier in lower case, without what says "or later" and without a minor version; a
    Creative Commons licence without any version."""
    name = re.sub(r"(?:-only|-or-later|\+)$", "", name.lower())
    return re.sub(r"-\d.*", "", name) if name.startswith("cc-") else re.sub(r"\.0+$", "", name)


def strictness(label: str) -> float:
    known = [k for k in STRICTNESS if label == k or label.startswith(k + "-")]
    return STRICTNESS[max(known, key=len)] if known else UNKNOWN


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels of the licences in an expression and how strict it is as a whole.

    ``with`` binds closer than ``and``, and ``and`` closer than ``or``.  The expression ends where a text
    that can't continue it begins, such as the end of a comment.  One that is cut off or has an open
    bracket counts as its strictest licence.
    """
    labels: dict[str, float] = {}
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        right, left, name = values.pop(), values.pop(), waiting.pop()
        values.append({"or": min, "and": max, "with": lambda a, _: max(
            [g for g in GRADES if g < a], default=0.0)}[name](left, right))

    at, operand = 0, True
    while m := _TOKEN.match(expression, at):
        token = m[1].lower()
        if operand == (token in _BINDS or token == ")"):
            break
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                break
            waiting.pop()
        elif token in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                apply()
            waiting.append(token)
            operand = True
        else:
            if not waiting or waiting[-1] != "with":
                label = licence_label(token)
                labels[label] = strictness(label)
            values.append(strictness(licence_label(token)))
            operand = False
        at = m.end()
    if operand or "(" in waiting:
        return set(labels), max(labels.values(), default=0.0)
    while waiting:
        apply()
    return set(labels), values[0]


@lru_cache(maxsize=1)
def automaton() -> ahocorasick.Automaton:
    """Finds every phrase between word limits; its values are kind, label and length."""
    phrases = ahocorasick.Automaton()
    for kind, table in (("tag", dict.fromkeys(TAGS)), ("notice", NOTICES), ("base", BASE_PHRASES)):
        for phrase, label in table.items():
            phrases.add_word(f" {phrase} ", (kind, label, len(phrase) + 2))
    phrases.make_automaton()
    return phrases


def scan(text: str) -> tuple:
    """Words, places of base phrases, first and last of these, base labels, all labels, and score."""
    words = text.encode("utf-8", "surrogatepass").translate(_SEPARATORS).split()
    # One character per byte, so that letters beyond ASCII stay within their word.
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base, found, tagged = [], set(), set(), False
    for end, (kind, label, length) in automaton().iter(line):
        if kind == "tag":
            tagged = True
        else:
            found.add(label)
        if kind == "base":
            base.add(label)
            starts.append(end + 1 - length)
    score = max(map(strictness, found), default=0.0)
    for m in TAGGED.finditer(text) if tagged else ():
        labels, strict = evaluate(m[1])
        found |= labels
        score = max(score, strict)
    first, last = (line.count(" ", 0, f(starts)) for f in (min, max)) if starts else (None, None)
    return len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(found)), score


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, the places of the base phrases (``n_base``,
    ``first_word``, ``last_word``; words count from 0), ``base_labels``, all ``labels``, and ``score``, how
    much the licences found restrict reuse: 0 for none or permissive ones, 1 for all rights reserved.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z counts as a-z.  A
    null text is empty.  Repeated rows give equal results; an empty table gives an empty one; other
    columns are ignored.
    """
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for piece in text_slices(pdf["text"]):
                part = pdf.iloc[piece]
                out = pd.DataFrame([scan(t) for t in part["text"]], columns=columns)
                out.insert(0, "id", part["id"].array)
                yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInPandas(
        rows, f"id {kind}, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double").withColumnRenamed("id", id_col)
