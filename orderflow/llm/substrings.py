"""Removal of word passages that stand anywhere else in the corpus.

Hashing every window of WINDOW words against every other would move more data
than the corpus holds. So anchors come first: shorter windows, hashed only where
the word's number modulo PERIOD is in a difference cover. For any two places
there is a shift below PERIOD that takes both to cover positions, so two equal
windows always share an aligned anchor. Only the windows around anchors that
repeat are then extended to the full width and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderflow.llm import blocks as corpus
from orderflow.llm import texts
from orderflow.llm.frames import table

WINDOW = 35
PERIOD = 21
# Every number below 21 is the difference of two of these, modulo 21.
COVER = (3, 6, 7, 12, 14)
ANCHOR = WINDOW - PERIOD + 1
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


class Passages:
    """The words of a block, their anchors, and the windows around repeated anchors."""

    def __init__(self, docs: pa.RecordBatch) -> None:
        self.words = texts.split_words(texts.text_bytes(docs.column("text")))
        self.keys = texts.word_hashes(self.words)
        at = texts.fits(self.words.first, ANCHOR)
        number = at - self.words.first[np.searchsorted(self.words.first, at, side="right") - 1]
        self.anchors = at[np.isin(number % PERIOD, COVER)]

    def anchor_keys(self) -> np.ndarray:
        return texts.window_hashes(self.keys, ANCHOR)[self.anchors]

    def windows(self, repeated: np.ndarray) -> np.ndarray:
        """Places of the full windows that hold a repeated anchor."""
        near = np.zeros(len(self.words) + 1, np.int32)
        at = self.anchors[repeated]
        np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
        np.add.at(near, at + 1, -1)
        at = texts.fits(self.words.first, WINDOW)
        return at[np.cumsum(near)[at] > 0]

    def window_keys(self, at: np.ndarray) -> np.ndarray:
        return texts.window_hashes(self.keys, WINDOW)[at]


def remove_repeated_passages(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Every row of ``docs`` without the words that a repeated window covers.

    Returns RESULT_SCHEMA; kept_text is null unless ``with_text``. Windows are
    compared as they stand in the input, also within one document and between
    repeated rows, so no copy stays. Null texts have no words. Rows with equal or
    null ids are treated each; other columns are not read.
    """
    blocks = corpus.packed(docs)
    n = corpus.bucket_count(blocks)

    def ask_anchors(block: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield corpus.Question(Passages(docs).anchor_keys(), n, narrow=True).requests(block)

    def ask_windows(block: int, docs: pa.RecordBatch, anchors: dict) -> Iterator[pa.RecordBatch]:
        own = Passages(docs)
        at = own.windows(corpus.Question(own.anchor_keys(), n, narrow=True).answered(anchors))
        yield corpus.Question(own.window_keys(at), n).requests(block)

    def cut(block: int, docs: pa.RecordBatch, anchors: dict, windows: dict) -> Iterator[pa.RecordBatch]:
        own = Passages(docs)
        at = own.windows(corpus.Question(own.anchor_keys(), n, narrow=True).answered(anchors))
        at = at[corpus.Question(own.window_keys(at), n).answered(windows)]
        gone = texts.covered(at, WINDOW, len(own.words))
        first, rows = own.words.first, []
        for i, (doc, text) in enumerate(zip(docs.column("doc_id").to_pylist(), docs.column("text").to_pylist(), strict=True)):
            words = (text or "").encode().split()
            drop = gone[first[i] : first[i + 1]]
            kept = b" ".join(w for w, d in zip(words, drop.tolist(), strict=True) if not d) if drop.any() else b" ".join(words)
            digest = hashlib.sha256(kept).hexdigest()
            rows.append((doc, len(words), int(drop.sum()), digest, kept.decode() if with_text else None))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        names = [f.split()[0] for f in RESULT_SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    anchors = corpus.answer_keys(corpus.each_block(blocks, [], ask_anchors, corpus.PAYLOAD_SCHEMA), narrow=True)
    windows = corpus.answer_keys(corpus.each_block(blocks, [anchors], ask_windows, corpus.PAYLOAD_SCHEMA))
    return corpus.each_block(blocks, [anchors, windows], cut, RESULT_SCHEMA)


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that stand elsewhere."""
    kept = remove_repeated_passages(table(spark, tables_dir, "documents"), with_text=False)
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")
