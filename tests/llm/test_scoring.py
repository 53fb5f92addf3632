"""Quality, toxicity, benchmark leaks and page text."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitas.llm import decontamination, main_text, quality_prior, queries, toxic_spans
from tests.llm.data import DOCUMENTS, ODD, documents, prose
from tests.llm.test_dedup import edited


def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_quality_separates_unseen_documents(spark):
    docs, labels = (queries.read(spark, root(), n) for n in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    model = quality_prior.fit_evidence(docs, labels.filter(~unseen))
    scored = quality_prior.quality_posteriors(docs, model).join(labels.filter(unseen), "doc_id")
    right = scored.select(F.avg(((F.col("quality_score") >= 0.5).cast("int") == F.col("quality")
                                 ).cast("double"))).first()[0]
    assert right > 0.97


def fixed_model(p):
    model = object.__new__(quality_prior.LogisticModel)
    model.base_rate = 0.5
    model.probability = lambda x: np.full(len(x), p)
    return model


def test_sparse_sites_are_shrunk_to_the_whole(spark):
    class ByLength:
        base_rate = 0.5

        @staticmethod
        def probability(x):
            return np.where(x[:, -2] > np.log1p(50) ** 2 / 50, 0.9, 0.1)

    good, bad = prose(100, 1), prose(10, 2)
    rows = [(i, good if i % 10 else bad) for i in range(200)] + [
        (i, bad if i % 10 else good) for i in range(200, 400)] + [(400, good)]
    docs = documents(spark, rows, source=lambda i: "good" if i < 200 else "bad" if i < 400 else "new")
    score = {r.doc_id: r.quality_score for r in quality_prior.quality_posteriors(
        docs, ByLength()).collect()}
    assert score[1] > score[400] > score[200]
    assert score[0] > score[201]


def test_toxicity_of_held_out_documents(spark):
    scored = queries.toxicity_scores(spark, root()).join(
        queries.read(spark, root(), "labels"), "doc_id").filter("held_out").collect()
    right = np.mean([r.predicted == r.toxic for r in scored])
    assert right > 0.95
    assert all(0 <= r.score <= 1 for r in scored)


def test_toxic_spans_point_at_the_words():
    assert toxic_spans.toxic_spans("an ugly  word, here", np.array([0, 1, 1, 0], bool)) == [(3, 14)]


def test_marginals_match_enumeration():
    field = toxic_spans.ChainField([])
    field.change = np.array([[0.5, -0.4], [-0.2, 0.9]])
    scores = np.array([-1.0, 2.0, 0.3, -0.5])
    weight = {}
    for path in np.ndindex(2, 2, 2, 2):
        weight[path] = np.exp(scores @ path + sum(field.change[a, b] for a, b in zip(path, path[1:])))
    expected = [sum(w for p, w in weight.items() if p[t]) / sum(weight.values()) for t in range(4)]
    got, _ = field.marginals(np.append(scores, 5.0), np.array([4, 1]))
    assert np.allclose(got[:4], expected)


def test_edited_copies_of_items_are_found(spark):
    items = spark.createDataFrame([(i, prose(15 + 5 * i, 50 + i)) for i in range(8)] + [
        (90, ""), (91, None)], "item_id long, text string")
    texts = {r.item_id: r.text for r in items.collect() if r.text}
    rows = []
    for i, t in texts.items():
        for edits in (0, int(0.2 * len(t.split()))):
            rows.append((100 * i + edits, f"{prose(80, i)} {edited(t, edits, i)} {prose(50, 7 + i)}"))
        rows.append((100 * i + 99, prose(200, 500 + i)))
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(
        documents(spark, rows), items, block_items=3).collect()}
    assert got == {(d, d // 100) for d, _ in rows if d % 100 != 99}


def test_alignment_scores():
    item = np.arange(10)
    assert decontamination.similarity(item, np.r_[90, item, 91]) == 1
    assert decontamination.similarity(item, np.r_[item[:5], 99, item[5:]]) == pytest.approx(0.95)
    assert decontamination.similarity(item, np.r_[item[:5], item[6:]]) == pytest.approx(0.85)
    assert decontamination.similarity(item, np.array([], int)) == 0


# A made-up page with the parts that must not reach the text.
PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body>
<header><p>Site name with a rather long slogan that goes on and on for many words</p></header>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use
cookies to make this page better for you and everybody else</div><article><h1>A &amp; B</h1>
<p>One   <b>bold</b>word&nbsp;here<br>new line<script>var x = "</p>";</script><p>Two<![foo[x]]>
<div class="ad">Buy now</div></article><section id="comments"><p>I liked this article very much, thank
you for writing all of it</p></section><form><label>Name</label></form>
<aside>Related</aside><footer>&copy; me</footer></body></html>"""


def test_page_text_has_the_article_only(spark):
    pages = spark.createDataFrame(
        [(1, "u", PAGE, "x"), (2, "u", None, "x"), (3, None, "", "x"), (4, "u", "<p", "x"),
         (4, "u", "<article>cut &amp of", "x")],
        "page_id long, url string, html string, text string")
    got = [(r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()]
    assert got == [(1, "A & B One boldword here new line Two", 36), (2, "", 0), (3, "", 0),
                   (4, "", 0), (4, "cut & of", 8)]


def test_odd_rows_and_empty_tables(spark):
    labels = queries.read(spark, root(), "labels")
    docs = queries.read(spark, root(), "documents")
    toxicity = toxic_spans.fit_toxicity(docs, labels)
    items = spark.createDataFrame([(1, "no id here at all")], "item_id long, text string")
    for operator in (lambda d: quality_prior.quality_posteriors(d, fixed_model(0.7)),
                     lambda d: toxic_spans.score_toxicity(d, toxicity)):
        assert operator(documents(spark, ODD)).count() == len(ODD)
        assert operator(spark.createDataFrame([], DOCUMENTS)).count() == 0
    assert decontamination.find_leaks(documents(spark, ODD), items).count() == 0
    assert decontamination.find_leaks(spark.createDataFrame([], DOCUMENTS), items).count() == 0


@pytest.mark.parametrize("page, expected", [
    ("<div class='layout has-sidebar'><article><p>{}</p></article></div>", 1),
    ("<div class='page has-sidebar'><p>{}</p></div>", 1),
    ("<div class='page sidebar-right'><article><p>{}</p><aside>{}</aside></article></div>", 1),
    ("<form><main><p>{}</p></main></form>", 1),
    ("<p>{}</p><svg class='icon'/><p>{}</p>", 2),
    ("<p>{}</p><button>more<p>{}</p>", 2),
    ("<div class='comments-area'><article><p>{}</p></article></div>", 0)])
def test_wrappers_and_open_elements_lose_no_article(page, expected):
    text = " ".join(["word"] * 40)
    got = main_text.main_text(page.replace("{}", text), main_text.block_tree())
    assert got == " ".join([text] * expected)


@pytest.mark.parametrize("page", [
    "<p>{}</p><p title=it's>{}</p><p>{} it's</p>", "<p data-id='menu'>{}</p>",
    "<div class='page sidebar-right'>{}</div>", "<div class='legal-text'>{}</div>",
    "<article><div class='post-header'><h1>{}</h1></div><p>{}</p></article>"])
def test_marks_alone_lose_no_text(page):
    text = " ".join(["word"] * 40)
    got = main_text.main_text(page.replace("{}", text), main_text.block_tree())
    assert got.count("word") == 40 * page.count("{}")


def test_figures_of_the_neighbours_decide_on_short_blocks():
    text = " ".join(["word"] * 40)
    menu = "<ul><li><a href=a>Home</a><li><a href=b>All news</a></ul>"
    share = "<ul><li><a href=a>Share this</a><li><a href=b>Related story</a></ul>"
    tree = main_text.block_tree()
    for page in ("{menu}<h1>A title</h1><p>{text}</p><p>Short one.</p><p>{text}</p>{menu}",
                 "<article><h1>A title</h1><p>{text}</p><p>Short one.</p><p>{text}</p>{share}</article>"):
        got = main_text.main_text(page.format(menu=menu, share=share, text=text), tree)
        assert got == f"A title {text} Short one. {text}"


def test_short_items_are_no_leaks(spark):
    items = spark.createDataFrame([(1, "Yes"), (2, "one two three four five six")], "item_id long, text string")
    docs = documents(spark, ["yes we can", "Yes", "so one two three four five six"])
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()] == [(2, 2)]


def test_models_without_documents(spark):
    labels = spark.createDataFrame([(1, 0, 1), (2, 1, 0)], "doc_id long, quality int, toxic int")
    empty = spark.createDataFrame([], DOCUMENTS)
    assert quality_prior.quality_posteriors(empty, quality_prior.fit_evidence(empty, labels)).count() == 0
    assert toxic_spans.score_toxicity(empty, toxic_spans.fit_toxicity(empty, labels)).count() == 0
