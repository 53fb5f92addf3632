"""Exact and near duplicates, fuzzy lines and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitas.llm import exact_dedup, fuzzy_lines, near_dedup, queries, repeated_passages
from civitas.llm.links import components, link_groups, near_pairs, shared_buckets
from tests.llm.data import DOCUMENTS, ODD, documents, prose


def upper_ascii(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected_groups(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[upper_ascii(t)].append(i)
    return sorted(((i, max((x for x in g if x is not None), default=None), len(g),
                    hashlib.sha256(t.encode()).hexdigest())
                   for t, g in groups.items() for i in g), key=str)


@pytest.mark.parametrize("digest", [F.md5, lambda c: F.substring(F.md5(c), 1, 1)])
def test_exact_groups_match_brute_force_even_when_digests_collide(spark, digest):
    rows = ODD + [(20, "Abc É"), (21, "aBC É"), (22, "abc é"), (23, "")] + [
        (30 + i, prose(12, i % 9)) for i in range(40)]
    got = exact_dedup.exact_groups(documents(spark, rows), keep="largest", digest=digest).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got),
                  key=str) == expected_groups(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")
                                              ).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 130)}}


def test_large_buckets_lose_no_link(spark):
    # One large group and many pairs of neighbours in one bucket.
    values = {i: 0 for i in range(200)} | {i: 10 * (i // 2) + i % 2 for i in range(200, 800)}
    nodes = spark.createDataFrame(list(values.items()), "node long, sketch long")

    def alike(x, y):
        return F.abs(x - y) <= 1

    def verify(pairs):
        return pairs.join(nodes.toDF("a", "x"), "a").join(nodes.toDF("b", "y"), "b").filter(
            alike(F.col("x"), F.col("y"))).select("a", "b")

    shared = shared_buckets(nodes.select(F.lit(1).alias("bucket"), "node"))
    got = link_groups(shared, verify, nodes, lambda x, y: near_pairs(x, y, alike)).collect()
    assert {r.node: r.root for r in got} == {i: 0 if i < 200 else i - i % 2 for i in values}


def edited(text, edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), edits):
        words[i] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(200, s) for s in range(5)]
    rows = list(enumerate([edited(b, e, 10 * s + e) for s, b in enumerate(base)
                           for e in (0, 1, 2, 3, 30)] + [base[0], "Short one", "short, one!"]))
    texts = [t for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        return x if root[x] == x else find(root[x])

    for i in range(len(rows)):
        sims = near_dedup.bag_similarity([texts[i]] * len(rows), texts)
        for j in np.flatnonzero(sims >= 0.8):
            a, b = sorted((find(i), find(int(j))))
            root[b] = a
    got = near_dedup.near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: find(i) for i, _ in rows}
    assert all(r.kept == (r.doc_id == r.class_id) for r in got)


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(6)]
    left = rng.choices(words, k=600)
    errors = []
    for edits in range(0, 300, 20):
        right = left[:]
        for i in rng.sample(range(600), edits):
            right[i] = rng.choice(words)
        pair = [" ".join(left), " ".join(right)]
        signs = near_dedup.signatures(*near_dedup.shingle_bags(pair), 2)
        errors.append(np.mean(signs[0] == signs[1]) - near_dedup.bag_similarity(*[[t] for t in pair])[0])
    assert abs(np.mean(errors)) < 0.03 and max(map(abs, errors)) < 0.15


def test_texts_of_one_template_meet_only_where_they_may_be_similar(spark):
    """Copies of one text with many edits of their own: most are 60 to 80 % alike, a few similar."""
    rng = random.Random(2)
    base = prose(150, 4).split()
    texts = []
    for i in range(300):
        edits = rng.choice((1, 4, 5, 6, 7)) if i % 4 else 1
        words = base[:]
        for k in rng.sample(range(150), edits):
            words[k] = f"own{rng.randrange(40)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    similar = {(i, j) for i in range(300) for j, s in enumerate(near_dedup.bag_similarity(
        [texts[i]] * i, texts[:i])) if s >= 0.8}
    nodes = docs.select("node", F.col("node").alias("root"), F.lit(True).alias("stray"))
    met = {(r.a, r.b) for r in near_dedup.rare_shingle_pairs(docs, nodes, 0.8).collect()}
    assert similar <= met and len(met) < 300 * 299 / 2 * 0.75
    groups = nodes.select("node", F.when(F.col("node").isin(list({k for p in similar for k in p})), -1).otherwise(
        F.col("node")).alias("root"))
    left = near_dedup.rare_shingle_pairs(docs, groups.withColumn("stray", F.col("root") >= 0), 0.8).count()
    assert left < len(texts)
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert all(got[i] == got[j] for i, j in similar)
    assert len(set(got.values())) == 300 - len(similar and {k for p in similar for k in p}) + len(
        {got[i] for i, _ in similar})


def test_fuzzy_lines_keep_the_first_of_each_group(spark):
    line = [prose(40, s) for s in range(4)]
    docs = documents(spark, [
        f"{line[0]}\nonly here once {line[1]}", f"{line[2]}!\n{line[0].upper()}.",
        f"{edited(line[2], 1, 1)}\n\n{line[3]}", f"too short\n{line[3][:-1]}", "too short", None])
    got = {(r.doc_id, r.line, r.kept_doc, r.kept_line)
           for r in fuzzy_lines.duplicate_lines(docs).collect()}
    assert got == {(1, 1, 0, 0), (2, 0, 1, 0), (3, 1, 2, 2)}
    kept = {r.doc_id: r.text for r in fuzzy_lines.drop_lines(
        docs, fuzzy_lines.duplicate_lines(docs)).collect()}
    assert kept[1] == f"{line[2]}!" and kept[3] == "too short" and kept[5] is None


def test_edited_lines_are_found_whichever_words_were_edited(spark):
    # Made-up lines; each is followed by a copy with one wrong letter in some of its words.
    rng = random.Random(5)
    pairs, kinds = [], []
    for words, edits in ((5, 1), (10, 1), (10, 2), (20, 2), (20, 4)):
        for longest in (False, True):
            for _ in range(40):
                line = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 10)))
                        for _ in range(words)]
                order = rng.sample(range(words), words)
                if longest:
                    order.sort(key=lambda i: -len(line[i]))
                copy = [w[:-1] + "z" if i in order[:edits] else w for i, w in enumerate(line)]
                pairs.append("\n".join([" ".join(line), " ".join(copy)]))
                kinds.append((words, edits, longest))
    found = Counter(kinds[r.doc_id] for r in fuzzy_lines.duplicate_lines(
        documents(spark, pairs)).collect() if r.kept_doc == r.doc_id)
    assert len(found) == 10 and min(found.values()) >= 36, found
    assert sum(found.values()) >= 0.93 * len(pairs), found


def test_short_lines_and_scripts_without_spaces_take_part(spark, scratch_dir):
    long = "数据清洗是训练语言模型之前最重要的一步工作"
    documents(spark, [f"Read more\n{long}", "read more!\nshare", f"{long[:-1]}程\n\nRead more"]
              ).write.parquet(f"{scratch_dir}/short-lines/documents.parquet")
    got = queries.duplicate_lines(spark, f"{scratch_dir}/short-lines").collect()
    assert {(r.doc_id, r.line, r.kept_doc, r.kept_line) for r in got} == {
        (1, 0, 0, 0), (2, 0, 0, 1), (2, 2, 0, 0)}


def test_numbers_vowel_signs_and_long_lines_count(spark):
    # Made-up lines; the long one has 20,000 words, of which a copy changes every tenth.
    long = prose(20_000, 7).split()
    docs = documents(spark, [
        "Total population 1990: 5\nकि की कु कू के कै", "Total population 2020: 731,204\nका को कौ कं कः कृ",
        "1990 2020", "1990, 2020", " ".join(long),
        " ".join("other" if i % 10 == 0 else w for i, w in enumerate(long))])
    got = fuzzy_lines.duplicate_lines(docs, min_words=1).collect()
    assert {(r.doc_id, r.line, r.kept_doc, r.kept_line) for r in got} == {(3, 0, 2, 0), (5, 0, 4, 0)}


def brute_removed(texts, length):
    """Removed spans per text by counting every string."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        kept = bytes(c for c, g in zip(d, gone) if not g)
        spans = sum(g and not p for g, p in zip(gone, [0, *gone]))
        out.append((len(d), len(d) - len(kept), spans, kept))
    return out


@pytest.mark.parametrize("frequent", [2000, 2])
def test_repeated_passages_match_brute_force(spark, frequent):
    rng = random.Random(1)
    common = prose(40, 99)
    texts = [None, "", "a" * 300, "ab" * 200, "é" * 90, common, common[:61], common[3:64]]
    for i in range(60):
        own = prose(60, i % 25)
        a, b = sorted(rng.sample(range(len(common)), 2))
        texts.append(own[rng.randrange(40):] + common[a:b] + prose(10, 1000 + i))
    docs = documents(spark, texts)
    got = repeated_passages.remove_repeats(docs, length=60, seed=20, frequent=frequent).collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in sorted(
        got, key=lambda r: r.doc_id)] == brute_removed(texts, 60)


@pytest.mark.parametrize("frequent", [2000, 2])
def test_a_common_passage_takes_few_ranges_per_document(spark, frequent):
    common = prose(40, 99)
    docs = documents(spark, [f"{prose(5, i)} {common} {prose(5, 50 + i)}" for i in range(20)])
    found = repeated_passages.texts_with_repeats(docs, length=60, seed=20, frequent=frequent).collect()
    assert len(found) == 20 and max(len(r.found) for r in found) < 15


def test_repeated_passages_of_stored_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = queries.read(spark, root, "documents").filter("n_chars < 6000")
    texts = {r.doc_id: r.text for r in docs.collect()}
    expected = dict(zip(texts, brute_removed(texts.values(), 400)))
    got = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected


@pytest.mark.parametrize("operator, rows", [
    (exact_dedup.exact_groups, len(ODD)), (near_dedup.near_duplicates, len(ODD)),
    (repeated_passages.remove_repeats, len(ODD)), (fuzzy_lines.duplicate_lines, None)])
def test_odd_rows_and_empty_tables(spark, operator, rows):
    got = operator(documents(spark, ODD)).collect()
    assert rows is None or len(got) == rows
    assert operator(spark.createDataFrame([], DOCUMENTS)).count() == 0
