"""Licence scans, filter interactions and the Merkle manifest, against plain versions."""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from civitas.llm import filter_audit, license_scan, merkle_manifest, queries
from tests.llm.data import DOCUMENTS, ODD, documents, prose


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("expression, labels, strict", [
    ("MIT", {"mit"}, 0.0),
    ("GPL-2.0-only", {"gpl-2"}, 0.5),
    ("MIT OR GPL-3.0-or-later", {"mit", "gpl-3"}, 0.0),
    ("MIT AND GPL-3.0+ */", {"mit", "gpl-3"}, 0.5),
    ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl-2"}, 0.25),
    ("MIT AND GPL-2.0 OR Apache-2.0", {"mit", "gpl-2", "apache-2"}, 0.0),
    ("MIT AND (GPL-2.0 OR CC-BY-NC-4.0)", {"mit", "gpl-2", "cc-by-nc"}, 0.5),
    ("MIT AND (GPL-2.0 OR", {"mit", "gpl-2"}, 0.5),
    ("LicenseRef-own", {"licenseref-own"}, 0.5),
    ("AND", set(), 0.0), ("", set(), 0.0), (")(", set(), 0.0)])
def test_licence_expressions(expression, labels, strict):
    assert license_scan.evaluate(expression) == (labels, strict)


def test_phrases_are_found_as_whole_words(spark):
    texts = [None, "", "Released under the MIT License.", "under the mit licenses", "éunder the mit license",
             "cc-by-nc CC BY\nNC, Apache License, Version 2.0", "x" * 300_000 + " cc by nc",
             "# SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND ISC\n", "under the mit license " * 9]
    got = license_scan.scan_licences(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(got, texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for phrase, label in license_scan.BASE_PHRASES.items()
                  for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        base = {label for _, label in places}
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(base)) and base <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert got[7].labels == "gpl-2,isc,mit" and got[7].score == 0


def plain_audit(docs: list[tuple], labels: dict) -> dict:
    """Every step of every order by filtering the rows again."""
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)

    def failed(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {name for name, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and i > first[text]}.items() if fails}

    rows = [(lang or "", failed(i, text or ""), labels.get(i, (0, 0))) for i, text, lang in docs]
    out = {}
    for part in {r[0] for r in rows}:
        orders = {}
        for order in map("".join, permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                mine = [r for r in rows if r[0] == part and name in r[1]]
                orders[order, step] = [len(left), len(gone), len(mine) - len(gone),
                                       sum(r[1] == {name} for r in mine), sum(r[2][0] for r in gone),
                                       sum(r[2][1] for r in gone)]
        for (order, step), values in orders.items():
            total = sum(v[1] for (o, s), v in orders.items() if o[s - 1] == order[step - 1])
            out[part, order, step] = (*values, total)
    return out


def test_audit_equals_filtering_again(spark):
    long = prose(120, 1)
    docs = [(1, long, "en"), (2, long, "de"), (3, long.upper(), "en"), (4, long.upper() + " #", "en"),
            (5, "a " * 150, None), (6, None, ""), (7, "", "en"), (8, "A&B", "de"), (9, long + " %", "en"),
            (9, long + " %", "en"), (None, long, "en"), (10, long, "en"), (11, "x\x0by z \x1c", "en")]
    labels = {1: (1, 0), 2: (1, 1), 3: (0, 1), 10: (1, 0), 9: (1, 0)}
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(1, None, None), (99, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit_filters(
        filter_audit.failure_cells(table, marks)).collect()}
    assert got == plain_audit(docs, labels) and len(got) == 3 * 600
    assert filter_audit.audit_filters(filter_audit.failure_cells(
        spark.createDataFrame([], DOCUMENTS), marks)).count() == 0


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the leaves, and the siblings before and after each leaf's ancestors."""
    paths, level, of = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for k, at in enumerate(of):
            start = at - at % fanout
            paths[k].append(("".join(level[start:at]), "".join(level[at + 1:start + fanout])))
        level = [sha(*level[i:i + fanout]) for i in range(0, len(level), fanout)]
        of = [at // fanout for at in of]
    return level[0], paths


@pytest.mark.parametrize("fanout, levels", [(2, 1), (3, 2), (8, 4)])
def test_manifest_equals_a_plain_tree(spark, fanout, levels):
    sizes = {None: 1, "": 2, "de": 17, "en": 83, "fr": 9, "é": 64}
    rows = [(1000 * k + i, lang, f"Text {i}" if i % 5 else None)
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, lang string, text string").repartition(5)
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    leaf = [merkle_manifest.row_digest(F.col("doc_id"), t) for t in (F.col("text"), changed)]
    got = {r.doc_id: r for r in merkle_manifest.manifest(docs, *leaf, fanout=fanout, levels=levels).collect()}

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    trees = {lang: plain_tree([sha(field(i), field(t)) for i, of, t in rows if of == lang], fanout)
             for lang in sizes}
    root, tops = plain_tree([trees[lang][0] for lang in sizes], fanout)
    assert len(got) == len(rows)
    for k, (lang, (subroot, paths)) in enumerate(trees.items()):
        for (i, _, text), path in zip([r for r in rows if r[1] == lang], paths):
            row, path = got[i], path + tops[k]
            assert (row.leaf, row.subroot, row.root) == (sha(field(i), field(text)), subroot, root)
            assert row.proof_sha256 == sha(*[s for pair in path for s in pair])
            node = sha(field(i), field(text and text.lower() if i % 3 == 0 else text))
            for left, right in path:
                node = sha(left, node, right)
            assert row.folded_root == node and row.verified == (text is None or i % 3 != 0)


def test_odd_rows_and_empty_tables(spark):
    leaf = merkle_manifest.row_digest(F.col("doc_id"), F.col("text"))
    for rows in (ODD, [], [(1, "alone")]):
        docs = documents(spark, rows)
        got = merkle_manifest.manifest(docs, leaf, leaf).collect()
        assert len(got) == len(rows) and all(r.verified for r in got)
        assert license_scan.scan_licences(docs).count() == len(rows)
    assert got[0].root == got[0].leaf and got[0].proof_sha256 == sha("")


def test_tampered_documents_are_told(spark, tmp_path):
    documents(spark, [(i, "Text" if i % 2 else "text") for i in range(20)]).write.parquet(
        str(tmp_path / "documents.parquet"))
    got = queries.tamper_check(spark, str(tmp_path)).withColumn(
        "changed", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0) & (F.col("doc_id") % 2 == 1))
    assert got.filter(F.col("verified") == F.col("changed")).count() == 0
