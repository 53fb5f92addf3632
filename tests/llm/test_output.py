"""Source mixing, token packing and the whole pipeline."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from civitas.llm import queries, source_mixing, token_packing
from tests.llm.data import DOCUMENTS, ODD, documents, prose


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 70_001, np.uint64).astype(np.uint32)
    packed = token_packing.pack(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    for a, b in ((0, len(ids)), (5, 6), (65_530, 65_550), (9, 9)):
        assert np.array_equal(token_packing.unpack(packed, bits, a, b), ids[a:b])


def test_stored_tokens_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    rows = [(i, t) for i, t in ODD if i is not None] + [
        (i, f"It's {prose(50, i)}, 3.5 ... <|endoftext|> Á \t x\r\ny ΑΣ ") for i in range(10, 60)]
    start, expected = 0, []
    for i, t in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    blocks = token_packing.token_blocks(documents(spark, rows), queries.tokenizer_path(), 1,
                                        block_tokens=500)
    got = [tuple(r) for r in token_packing.read_documents(blocks).collect()]
    assert sorted(got) == expected


def test_words_in_capitals_are_encoded_once():
    encoder = token_packing.WordEncoder(queries.tokenizer_path())
    texts = ["The THE the", "thE \u00c9t\u00c9", "H\u0331 h\u0331 J\u030c E\u0301", "<|ENDOFTEXT|> <|endoftext|> \u0130I"]
    got = encoder.encode(texts[:1])[0]
    assert len(encoder.index) == 1 and len(set(got.tolist())) == 1
    assert [i.tolist() for i in encoder.encode(texts)] == [
        encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_mix_covers_every_document_within_the_repetition_limit(spark):
    docs = documents(spark, [(i, prose(20, i)) for i in range(1200)],
                     source=lambda i: "big" if i < 1000 else "small" if i < 1150 else None)
    got = source_mixing.mix_sources(docs, max_repeats=3.0).collect()
    drawn = Counter(r.doc_id for r in got)
    assert len(drawn) == 1200 and max(drawn.values()) <= 3
    share = Counter(r.source for r in got)
    assert share["big"] == 1000 and share[None] > 2.8 * 50
    assert all(0 <= r.place < 1 for r in got)


def test_budget_and_entropy(spark):
    docs = documents(spark, [(i, prose(20, i)) for i in range(9000)],
                     source=lambda i: "big" if i < 8000 else "small")
    got = source_mixing.mix_sources(docs, max_repeats=None, target_entropy=1.0,
                                    budget_tokens=40_000).collect()
    share = Counter(r.source for r in got)
    assert abs(share["big"] - 1000) < 80 and abs(share["small"] - 1000) < 80


def test_odd_rows_and_empty_tables(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert source_mixing.mix_sources(documents(spark, ODD)).count() >= len(ODD)
    assert source_mixing.mix_sources(empty).count() == 0
    for docs, n in ((documents(spark, ODD), len(ODD)), (empty, 0)):
        blocks = token_packing.token_blocks(docs, queries.tokenizer_path(), 1)
        assert token_packing.read_documents(blocks).count() == n


def test_pipeline_keeps_the_columns_and_clean_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = queries.read(spark, root, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns, name
    kept = docs.select("doc_id").distinct().count()
    assert 0.5 * before < kept < before
    blocks = corpus_pipeline.run(spark, root)
    assert set(sum((r.doc_ids for r in blocks.select("doc_ids").collect()), [])) == {
        r.doc_id for r in docs.select("doc_id").distinct().collect()}


def test_near_duplicates_are_dropped_by_row_not_by_id(spark):
    a, b, c = (prose(60, s) for s in range(3))
    docs = documents(spark, [(1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (None, b), (4, ""),
                             (4, ""), (5, "")])
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, a), (2, b), (3, c), (4, ""), (5, "")]
