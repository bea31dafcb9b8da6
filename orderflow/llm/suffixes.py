"""Removal of byte strings that an earlier document already has.

A string of WINDOW bytes is the beginning of a suffix, so equal strings are
neighbours in the sorted order of all suffixes. Suffixes are range-partitioned
by leading characters at splitters sampled from the corpus, and every partition
sorts its own with a multikey sort, eight characters at a time, that goes on only
where suffixes still tie.

Neither all suffixes nor all texts are sent there. Each window is placed by its
anchor, the sixteen bytes in it with the smallest hash, which equal windows share;
so equal windows meet in one partition however it is cut. Windows with the same
anchor are neighbours in their text and travel as one short segment, and only if
the anchor stands elsewhere too. Equal segments of a block travel once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import blocks as corpus
from orderflow.llm import texts
from orderflow.llm.frames import table
from orderflow.llm.simhash import xxh64

WINDOW = 50
ANCHOR = 16
SAMPLE_BLOCKS = 64
SAMPLE_EVERY = 64
PARTS_PER_BUCKET = 4
NO_ID = np.iinfo(np.int64).max  # documents without an id come after all others
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of keys[i:i + width] for every i at which that fits."""
    size = 1
    while 2 * size <= width:
        keys, size = np.minimum(keys[:-size], keys[size:]), 2 * size
    return np.minimum(keys[: len(keys) - (width - size)], keys[width - size :]) if width > size else keys


def leading(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers that sort like the bytes."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))[at].byteswap()


def equal_strings(data: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Multikey sort: (places in ``at``, group) of strings of ``width`` bytes that have an equal, by group."""
    tied, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for offset in range(0, width, 8):
        key = leading(data, at[tied] + offset)
        if width - offset < 8:
            key >>= np.uint64(8 * (8 - width + offset))
        order = np.lexsort((key, group)) if offset else np.argsort(key)
        tied, group, key = tied[order], group[order], key[order]
        new = np.ones(len(tied), bool)
        new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        group = np.cumsum(new) - 1
        several = np.bincount(group, minlength=1)[group] > 1
        tied, group = tied[several], group[several]
    return tied, group


def first_of_equals(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each item, the item with an equal key and the smallest document."""
    order = np.lexsort((doc, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    out = np.empty(len(keys), np.int64)
    out[order] = order[new][np.cumsum(new) - 1]
    return out


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (size[0] numbers), start[1], ..."""
    ends = np.cumsum(size)
    return np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)


class Segments:
    """The windows of a block that share an anchor, as runs of text."""

    def __init__(self, docs: pa.RecordBatch) -> None:
        self.text = texts.text_bytes(docs.column("text"))
        ids = docs.column("doc_id").fill_null(NO_ID).to_numpy()
        self.windows = texts.fits(self.text.bounds, WINDOW)
        lanes = self.text.lanes()
        grams = texts.mix(lanes[:-8], lanes[8:])
        place = np.arange(len(grams), dtype=np.uint64)
        lowest = _lowest((grams & ~np.uint64(0xFFFFFFFF)) | place, WINDOW - ANCHOR + 1)
        self.anchor = (lowest[self.windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.ones(len(self.windows), bool)
        new[1:] = (self.anchor[1:] != self.anchor[:-1]) | (np.diff(self.windows) != 1)
        first = np.flatnonzero(new)
        self.size = np.diff(np.append(first, len(self.windows)))
        self.start, self.anchor = self.windows[first], self.anchor[first]
        self.doc = ids[np.searchsorted(self.text.bounds, self.start, side="right") - 1] if len(first) else ids[:0]
        self.anchor_keys = grams[self.anchor]

    def keep(self, repeated: np.ndarray) -> None:
        """Go on with the segments whose anchor stands elsewhere, and find equal ones."""
        self.start, self.size, self.doc, self.anchor = (
            x[repeated] for x in (self.start, self.size, self.doc, self.anchor)
        )
        keys = xxh64(self.text.data, self.start, self.size + WINDOW - 1)
        self.like = first_of_equals(keys, self.doc)
        self.sent = np.flatnonzero(self.like == np.arange(len(self.like)))

    def requests(self, block: int, splitters: np.ndarray) -> pa.RecordBatch:
        """The distinct segments, dealt out by the leading characters of their anchors."""
        bucket = self._buckets(splitters)
        payloads, buckets = [], np.unique(bucket)
        for b in buckets:
            own = self.sent[bucket == b]
            body = self.text.data[ragged(self.start[own], self.size[own] + WINDOW - 1)]
            raw = b"".join(x.tobytes() for x in (np.array([len(own)]), self.doc[own], self.size[own].astype(np.uint8), body))
            payloads.append(len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True))
        return corpus.payload_rows(block, buckets, payloads)

    def _buckets(self, splitters: np.ndarray) -> np.ndarray:
        token = leading(self.text.data, self.anchor[self.sent])
        low, high = np.searchsorted(splitters, token), np.searchsorted(splitters, token, side="right")
        # A token so frequent that it fills whole ranges is spread over them by the bytes that follow.
        rest = texts.mix(leading(self.text.data, self.anchor[self.sent] + 8), token) >> np.uint64(20)
        return (low + (rest % (high - low + 1).astype(np.uint64)).astype(np.int64)).astype(np.int32)

    def removed(self, splitters: np.ndarray, answers: dict[int, bytes]) -> np.ndarray:
        """Mask over the bytes of those that a window of an earlier document covers."""
        bucket = self._buckets(splitters)
        first = np.cumsum(self.size) - self.size
        flags = np.zeros(int(self.size.sum()), bool)
        for b in np.unique(bucket).tolist():
            at = ragged(first[self.sent[bucket == b]], self.size[self.sent[bucket == b]])
            flags[at] = np.unpackbits(np.frombuffer(answers[b], np.uint8), count=len(at))
        flags = _spread(flags, first, self.size, self.like, self.doc)
        return texts.covered(ragged(self.start, self.size)[flags], WINDOW, self.text.size)


def _spread(flags, first, size, like, doc) -> np.ndarray:
    """Flags of all segments from those of the ones they equal; later documents lose every window."""
    same = flags[ragged(first[like], size)]
    return same | np.repeat(doc > doc[like], size)


def find_earlier(payloads: list[bytes]) -> list[bytes]:
    """For all segments of a partition, which windows a document with a smaller id has too."""
    docs, sizes, bodies, ends = [], [], [], [0]
    for p in payloads:
        raw = pa.decompress(memoryview(p)[8:], int.from_bytes(p[:8], "little"), codec="zstd", asbytes=True)
        n = int(np.frombuffer(raw, np.int64, 1)[0])
        docs.append(np.frombuffer(raw, np.int64, n, 8))
        sizes.append(np.frombuffer(raw, np.uint8, n, 8 + 8 * n))
        bodies.append(np.frombuffer(raw, np.uint8, offset=8 + 9 * n))
        ends.append(ends[-1] + int(sizes[-1].sum(dtype=np.int64)))
    data = np.concatenate([*bodies, np.zeros(64, np.uint8)])
    doc, size = np.concatenate(docs), np.concatenate(sizes).astype(np.int64)
    length = size + WINDOW - 1
    start = np.cumsum(length) - length
    first = np.cumsum(size) - size
    like = first_of_equals(xxh64(data, start, length), doc)
    own = np.flatnonzero(like == np.arange(len(like)))
    window, slot, owner = ragged(start[own], size[own]), ragged(first[own], size[own]), np.repeat(doc[own], size[own])
    tied, group = equal_strings(data, window, WINDOW)
    flags = np.zeros(int(size.sum()), bool)
    if len(tied):
        edge = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        smallest = np.repeat(np.minimum.reduceat(owner[tied], edge), np.diff(np.append(edge, len(tied))))
        flags[slot[tied]] = smallest < owner[tied]
    flags = _spread(flags, first, size, like, doc)
    return [np.packbits(flags[a:b]).tobytes() for a, b in zip(ends, ends[1:], strict=False)]


def sample_splitters(blocks: DataFrame, n: int) -> np.ndarray:
    """Up to ``n`` leading characters that cut the anchors of a bounded sample of blocks evenly."""

    def sample(block: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own = Segments(docs)
        yield pa.RecordBatch.from_arrays([pa.array(leading(own.text.data, own.anchor[::SAMPLE_EVERY]).view(np.int64))], ["token"])

    share = max(1, blocks.count() // SAMPLE_BLOCKS)
    some = blocks.where(F.pmod(F.xxhash64("block"), F.lit(share)) == 0)
    tokens = corpus.each_block(some, [], sample, "token long").toPandas()["token"].to_numpy(np.int64).view(np.uint64)
    return np.sort(tokens)[np.linspace(0, len(tokens) - 1, n, dtype=int)] if len(tokens) else tokens


def remove_earlier_strings(docs: DataFrame, with_bytes: bool = True) -> DataFrame:
    """Every row of ``docs`` without the bytes that strings of earlier documents cover.

    Returns RESULT_SCHEMA; kept is null unless ``with_bytes``. The earlier of two
    documents is that with the smaller doc_id; rows without an id come last, and
    rows with equal ids take nothing from each other. Strings are compared as they
    stand in the input and never span two documents. Null texts are empty.
    """
    blocks = corpus.packed(docs)
    n = corpus.bucket_count(blocks)
    splitters = sample_splitters(blocks, PARTS_PER_BUCKET * n)

    def ask_anchors(block: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield corpus.Question(Segments(docs).anchor_keys, n, narrow=True).requests(block)

    def sieved(docs: pa.RecordBatch, anchors: dict) -> Segments:
        own = Segments(docs)
        own.keep(corpus.Question(own.anchor_keys, n, narrow=True).answered(anchors))
        return own

    def send_segments(block: int, docs: pa.RecordBatch, anchors: dict) -> Iterator[pa.RecordBatch]:
        yield sieved(docs, anchors).requests(block, splitters)

    def cut(block: int, docs: pa.RecordBatch, anchors: dict, earlier: dict) -> Iterator[pa.RecordBatch]:
        own, rows = sieved(docs, anchors), []
        gone, bounds, data = own.removed(splitters, earlier), own.text.bounds, own.text.data
        for i, doc in enumerate(docs.column("doc_id").to_pylist()):
            text, drop = data[bounds[i] : bounds[i + 1]], gone[bounds[i] : bounds[i + 1]]
            spans = int(drop[:1].sum() + (drop[1:] & ~drop[:-1]).sum())
            kept = text[~drop].tobytes()
            rows.append((doc, len(text), int(drop.sum()), spans, hashlib.sha256(kept).hexdigest(), kept if with_bytes else None))
        kinds = [*[pa.int64()] * 4, pa.string(), pa.binary()]
        names = [f.split()[0] for f in RESULT_SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    anchors = corpus.answer_keys(corpus.each_block(blocks, [], ask_anchors, corpus.PAYLOAD_SCHEMA), narrow=True)
    earlier = corpus.answer(corpus.each_block(blocks, [anchors], send_segments, corpus.PAYLOAD_SCHEMA), find_earlier)
    return corpus.each_block(blocks, [anchors, earlier], cut, RESULT_SCHEMA)


def run_earlier_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings that earlier documents have."""
    kept = remove_earlier_strings(table(spark, tables_dir, "documents"), with_bytes=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
