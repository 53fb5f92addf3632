"""Token ids in fixed-width bit-packed blocks.

Documents are encoded, joined in id order and stored as a table of blocks.  Each id takes
the fewest bits that hold the vocabulary, so the position of any token in a block is a
multiplication, and numpy unpacks a whole block or any slice of it at once.

A stored block is one row: ``part`` and ``block`` give its place in the corpus order,
``bits`` the width of an id, ``n_tokens`` the ids it holds, ``doc_ids`` and ``offsets`` the
documents in it and where each starts, and ``payload`` the packed ids.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.llm.text import text_slices

BLOCK_TOKENS = 1 << 16
# Ids packed or unpacked at a time; a multiple of eight, so that chunks meet at whole bytes.
CHUNK = 1 << 16
# Distinct words whose ids a worker remembers.
CACHED_WORDS = 800_000
# Marks that may combine with the letter before them.
_MARKS = re.compile("[\u0300-\u036f]")

BLOCK_SCHEMA = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()),
    T.StructField("bits", T.IntegerType()), T.StructField("n_tokens", T.LongType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("offsets", T.ArrayType(T.LongType())),
    T.StructField("payload", T.BinaryType())])


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids as consecutive ``bits``-wide little-endian fields."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    out = []
    for at in range(0, len(ids), CHUNK):
        fields = ids[at:at + CHUNK].astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)
        out.append(np.packbits((fields & 1).astype(np.uint8).ravel(), bitorder="little").tobytes())
    return b"".join(out)


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block; only the bytes that hold them are touched."""
    if bits == 16:
        return np.frombuffer(payload, "<u2", stop - start, 2 * start).astype("<u4")
    out = [np.empty(0, np.uint32)]
    for a in range(start, stop, CHUNK):
        b = min(a + CHUNK, stop)
        skip = a * bits % 8
        window = np.frombuffer(payload, np.uint8, -(-b * bits // 8) - a * bits // 8, a * bits // 8)
        fields = np.zeros((b - a, 32), np.uint8)
        fields[:, :bits] = np.unpackbits(window, bitorder="little")[
            skip:skip + (b - a) * bits].reshape(-1, bits)
        out.append(np.packbits(fields, axis=1, bitorder="little").view("<u4").ravel())
    return np.concatenate(out)


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never span a space or a line break, nor a word
    and the marks after it.

    Each word is then encoded alone with the same ids as in its text, so repeated words, most
    of any corpus, are looked up instead of encoded again.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        # Ids that close a word, where the vocabulary tells them apart.
        self.closes = np.zeros(1 << self.bits, bool)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if suffix:
            self.closes[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str(
            string.ascii_uppercase) == string.ascii_lowercase
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.table = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.table = np.concatenate([self.table, ids.astype(np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def _known(self, words: list[str]) -> np.ndarray:
        """Places of the words in the index, -1 for unknown ones."""
        return np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))

    def _ids(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the known words at ``at``, one after another, and the number of each."""
        starts, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        ends = np.cumsum(sizes)
        return self.table[np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)], sizes

    def _encode_new(self, words: list[str]) -> None:
        """Encode unknown words, those of letters alone many at a time."""
        alone = [w for w in words if not w.isalpha()]
        letters = [w for w in words if w.isalpha()]
        done, ids, sizes = [], [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for i in range(0, len(letters), 1000):
            some = letters[i:i + 1000]
            got = np.array(self.tokenizer.encode_batch_fast(
                [" ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.closes[got]) + 1
            # Some letters are taken apart by the tokenizer; their words are encoded alone.
            if len(ends) != len(some):
                alone += some
                continue
            done += some
            ids.append(got)
            sizes.append(np.diff(ends, prepend=0))
        each = [e.ids for e in self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)]
        ids += [np.array(e, np.uint32) for e in each]
        sizes.append(np.array([len(e) for e in each], np.int64))
        self._add(done + alone, np.concatenate(ids), np.concatenate(sizes))

    def _learn(self, words: list[str]) -> None:
        whole, marked, parts = set(), [], []
        for word in words:
            stem = word.rstrip(".,;:!?#$&*")
            if stem != word and (stem.isalpha() if stem.isascii() else
                                 unicodedata.normalize("NFC", stem).lower().isalpha()):
                marked.append(word)
                parts += [stem, word[len(stem):]]
            else:
                whole.add(word)
        self._encode_new([w for w in whole.union(parts) if w not in self.index])
        ids, sizes = self._ids(self._known(parts))
        self._add(marked, ids, sizes.reshape(-1, 2).sum(1))

    def _plain(self, texts: list[str]) -> pa.Array:
        """The texts with a space for each line break, and with small letters for ASCII capitals where
        the tokenizer makes no difference, so that fewer distinct words are left to encode."""
        plain = pa.array([t.replace("\n", " ") for t in texts], pa.large_string())
        if not self.lowers:
            return plain
        # Special tokens keep their case, and some marks join small letters only.
        same = pa.array(["<" not in t and (t.isascii() or not _MARKS.search(t)) for t in texts], pa.bool_())
        return pc.if_else(same, pc.ascii_lower(plain), plain)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = pc.split_pattern(self._plain(texts), " ")
        coded = pc.list_flatten(split).dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.index) + len(words) > CACHED_WORDS:
            self._clear()
        at = self._known(words)
        new = np.flatnonzero(at < 0)
        if len(new):
            unknown = [words[i] for i in new]
            self._learn(unknown)
            at[new] = self._known(unknown)
        ids, sizes = self._ids(at[coded.indices.to_numpy()])
        last = np.cumsum(pc.list_value_length(split).to_numpy()) - 1
        return np.split(ids, np.cumsum(sizes)[last[:-1]])


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def token_blocks(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The packed blocks of all documents in ascending id order; write them to keep them.

    Each document's ids are followed by ``end_id``.  A block holds whole documents and closes at
    ``block_tokens`` ids, so a longer document has a block of its own.

    A null text is encoded as an empty one, to the end id alone.  Documents with a null id come
    first; repeated ids stay in the corpus, next to each other.  An empty table has no blocks.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        held, doc_ids, size, block = [], [], 0, 0

        def row() -> pd.DataFrame:
            lengths = [len(i) for i in held]
            return pd.DataFrame([{
                "part": part, "block": block, "bits": encoder.bits, "n_tokens": size,
                "doc_ids": doc_ids, "offsets": (np.cumsum(lengths) - lengths).tolist(),
                "payload": pack(np.concatenate(held), encoder.bits)}])

        for pdf in batches:
            for piece in text_slices(pdf["text"]):
                chunk = pdf.iloc[piece]
                for doc_id, ids in zip(chunk["id"], encoder.encode(chunk["text"].tolist())):
                    held.append(np.append(ids, np.uint32(end_id)))
                    doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                    size += len(held[-1])
                    if size >= block_tokens:
                        yield row()
                        held, doc_ids, size, block = [], [], 0, block + 1
        if held:
            yield row()

    ordered = docs.select(F.col(id_col).cast("long").alias("id"),
                          F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return ordered.repartitionByRange("id").sortWithinPartitions("id").mapInPandas(
        encode, BLOCK_SCHEMA)


def read_documents(blocks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: its ``start`` in the whole token stream, ``n_tokens`` and
    the CRC-32 of its ids as little-endian 32-bit integers.

    Each block is unpacked where it is read.  The starts come from the block lengths alone:
    summed within each part, and over the parts by one row per part.
    """
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for b in pdf.itertuples():
                ends = np.append(b.offsets[1:], b.n_tokens).astype(np.int64)
                yield pd.DataFrame({
                    "part": b.part, "block": b.block,
                    "id": pd.array([None if pd.isna(i) else int(i) for i in b.doc_ids], "Int64"),
                    "offset": b.offsets, "n_tokens": ends - b.offsets,
                    "ids_crc32": [zlib.crc32(unpack(b.payload, b.bits, s, e).tobytes())
                                  for s, e in zip(b.offsets, ends)]})

    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    lengths = blocks.select("part", "block", "n_tokens")
    parts = lengths.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = lengths.join(parts, "part").select("part", "block", (
        F.col("part_start") + F.coalesce(F.sum("n_tokens").over(
            before.partitionBy("part").orderBy("block")), F.lit(0))).alias("block_start"))
    found = blocks.mapInPandas(decode, "part int, block int, id long, offset long, "
                                       "n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "block"]).select(
        F.col("id").alias(id_col), (F.col("block_start") + F.col("offset")).alias("start"),
        "n_tokens", "ids_crc32")
