"""Packing tokenised documents into sequences of fixed capacity.

Harmonic packing: a piece between 1/(k+1) and 1/k of the capacity belongs to
class k, and a sequence of class k is full with k such pieces. So every worker
fills its own sequences as the pieces come, without knowing the others.

A document may be cut. Whole sequences come off first, then halves, quarters
and eighths, which fill their classes exactly; only the small rest is padded.
Sequences still open when a worker ends are refilled from one another.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderflow.llm import texts
from orderflow.llm.frames import table

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 2048
LAST_CLASS = 32
END_OF_DOCUMENT = 1
WORD_END = "</w>"
CACHED_WORDS = 2_000_000
PIECE_FIELDS = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long"
_ID_TYPE = np.dtype("<u4")
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".,;:!?"]] = True
# Bytes of A-Z, a-z and the letters from U+00C0 to U+00FF in UTF-8; two places there are signs.
_PLAIN_LETTER = np.zeros(256, bool)
_PLAIN_LETTER[[*range(65, 91), *range(97, 123), 0xC3, *range(0x80, 0xC0)]] = True
_PLAIN_LETTER[[0x97, 0xB7]] = False
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


class WordTokenizer:
    """Token ids of whole texts, word by word.

    For lower-casing tokenizers that never join characters across ASCII white
    space and mark the last token of a word. Each distinct word of a batch is
    encoded once and its ids are copied to every place where it stands. Stops at
    the end of a word are words of their own, as the tokenizer has it too.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        """Start without known words: sorted hashes, and where the ids of each word lie in ``flat``."""
        self.keys, self.flat = np.zeros(0, np.uint64), np.zeros(0, _ID_TYPE)
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encode those of some distinct words that aren't known yet."""
        at = np.searchsorted(self.keys, keys)
        fresh = np.append(self.keys, np.uint64(0))[at] != keys
        flat, size = self._distinct(data, start[fresh], end[fresh])
        self.begin = np.insert(self.begin, at[fresh], len(self.flat) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at[fresh], size)
        self.keys = np.insert(self.keys, at[fresh], keys[fresh])
        self.flat = np.append(self.flat, flat)

    def _ids(self, spelled: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(spelled, add_special_tokens=False)
        return [np.array(e.ids, _ID_TYPE) for e in encoded]

    def _distinct(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, one after another, and how many each word has."""
        other = np.append(0, np.cumsum(~_PLAIN_LETTER[data]))
        plain = other[end] == other[start]
        spell = lambda i: data[start[i] : end[i]].tobytes().decode()
        # Words of plain letters go in together: only the last token of each is marked.
        rows = np.flatnonzero(plain)
        together = [" ".join(map(spell, rows[k : k + 1000].tolist())) for k in range(0, len(rows), 1000)]
        ids = np.concatenate([np.zeros(0, _ID_TYPE), *self._ids(together)])
        sizes = np.zeros(len(start), np.int64)
        sizes[rows] = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        single = self._ids([spell(i) for i in np.flatnonzero(~plain).tolist()])
        sizes[~plain] = [len(x) for x in single]
        flat = np.empty(int(sizes.sum()), _ID_TYPE)
        in_plain = np.repeat(plain, sizes)
        flat[in_plain] = ids
        flat[~in_plain] = np.concatenate([np.zeros(0, _ID_TYPE), *single])
        return flat, sizes

    def encode(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and where each text begins."""
        text = texts.text_bytes(column)
        if b"<|" not in text.data.tobytes():  # special tokens are matched before letters become small
            text.data[(text.data >= 65) & (text.data <= 90)] += 32
        words = texts.split_words(text)
        start, stop, first = _without_stops(words)
        parts = texts.Words(text, start, stop, first)
        keys, where, back = np.unique(texts.word_hashes(parts), return_index=True, return_inverse=True)
        if len(self.keys) > CACHED_WORDS:
            self._forget()
        self._learn(keys, text.data, start[where], stop[where])
        at = np.searchsorted(self.keys, keys)
        flat = np.append(self.flat, _ID_TYPE.type(end))
        begin, size = np.append(self.begin[at], len(self.flat)), np.append(self.size[at], 1)
        order = np.insert(back, first[1:], len(keys))
        n = size[order]
        ends = np.cumsum(n)
        ids = flat[np.repeat(begin[order] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.append(0, ends)[first + np.arange(len(first))]


def _without_stops(words: texts.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of all words with their final stops cut off as words, and each text's first one."""
    data, core = words.text.data, words.end.copy()
    todo = np.arange(len(words))
    while len(todo := todo[(core[todo] > words.start[todo]) & _STOP[data[core[todo] - 1]]]):
        core[todo] -= 1
    # After anything but letters and digits, the tokenizer takes stops together with it.
    other = np.append(0, np.cumsum(~(_PLAIN_LETTER | _DIGIT)[data]))
    core = np.where(other[core] == other[words.start], core, words.end)
    # Of a word that is all stops, the core is empty and stays away.
    cuts = np.stack([words.start, core, core, words.end], 1).reshape(-1, 2)
    solid = cuts[:, 1] > cuts[:, 0]
    return cuts[solid, 0], cuts[solid, 1], np.append(0, np.cumsum(solid))[2 * words.first]


@functools.lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python process, which knows the words of earlier tasks too."""
    return WordTokenizer(definition)


def piece_sizes(n: int, capacity: int = CAPACITY) -> list[int]:
    """Cut ``n`` tokens: whole sequences, at most one half, quarter and eighth, and a rest."""
    sizes = [capacity] * (n // capacity)
    n %= capacity
    for part in (capacity // 2, capacity // 4, capacity // 8):
        if n >= part:
            sizes.append(part)
            n -= part
    return sizes + [n] * (n > 0)


class HarmonicPacker:
    """Fills sequences class by class; complete ones are handed on at once."""

    def __init__(self, emit: Callable, first_id: int, capacity: int = CAPACITY, last_class: int = LAST_CLASS) -> None:
        self.emit, self.next_id, self.capacity, self.last_class = emit, first_id, capacity, last_class
        self.open: dict[int, list] = {}
        self.filled: dict[int, int] = {}

    def add(self, doc, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        kind = min(self.capacity // len(ids), self.last_class)
        pieces, filled = self.open.setdefault(kind, []), self.filled.get(kind, 0)
        if filled + len(ids) > self.capacity:  # only in the last class, whose pieces vary
            self.close(pieces)
            pieces, filled = self.open.setdefault(kind, []), 0
            pieces.clear()
        pieces.append((doc, start, ids, doc_tokens))
        self.filled[kind] = filled + len(ids)
        if kind < self.last_class and len(pieces) == kind or self.filled[kind] == self.capacity:
            self.close(pieces)
            pieces.clear()
            self.filled[kind] = 0

    def close(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids, doc_tokens in pieces:
            self.emit(doc, start, ids, doc_tokens, self.next_id, offset)
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Refill the open sequences from one another, cutting pieces where one is full."""
        line, filled = [], 0
        for kind in sorted(self.open):
            for doc, start, ids, doc_tokens in self.open[kind]:
                while len(ids):
                    head = ids[: self.capacity - filled]
                    line.append((doc, start, head, doc_tokens))
                    filled, start, ids = filled + len(head), start + len(head), ids[len(head) :]
                    if filled == self.capacity:
                        self.close(line)
                        line, filled = [], 0
        if line:
            self.close(line)


def token_ids(ids: np.ndarray) -> list[int]:
    return ids.tolist()


def ids_checksum(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(np.ascontiguousarray(ids))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    value: Callable[[np.ndarray], object] = token_ids,
    value_field: str = "ids array<int>",
) -> DataFrame:
    """One row per piece, with its place in a sequence and ``value`` of its token ids.

    A null or empty text is one end-of-document token. Every row of ``docs`` is
    packed, rows with equal or null ids too; other columns than doc_id and text
    are not read. An empty table gives no pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as fh:
        definition = docs.sparkSession.sparkContext.broadcast(fh.read())
    name = value_field.split()[0]
    schema = f"{PIECE_FIELDS}, {value_field}"
    fields = [f.split()[0] for f in PIECE_FIELDS.split(", ")]
    value_type = pa.list_(pa.int32()) if "array" in value_field else pa.int64()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(definition.value)
        rows: list[tuple] = []
        packer = HarmonicPacker(
            lambda doc, start, ids, total, seq, offset: rows.append((doc, start, len(ids), total, seq, offset, value(ids))),
            TaskContext.get().partitionId() << 32,
        )

        def taken() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * (len(fields) + 1)
            arrays = [pa.array(c, pa.int64()) for c in columns[:-1]]
            rows.clear()
            return pa.RecordBatch.from_arrays([*arrays, pa.array(columns[-1], value_type)], [*fields, name])

        for batch in batches:
            for part in texts.slices(batch, "text"):
                ids, bounds = encoder.encode(part.column("text"), END_OF_DOCUMENT)
                for i, doc in enumerate(part.column("doc_id").to_pylist()):
                    at, total = int(bounds[i]), int(bounds[i + 1] - bounds[i])
                    start = 0
                    for size in piece_sizes(total):
                        piece = ids[at + start : at + start + size]
                        packer.add(doc, start, piece if size == CAPACITY else piece.copy(), total)
                        start += size
                yield taken()
        packer.finish()
        yield taken()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema)


def checksummed_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The pieces of ``docs`` with a checksum in place of their ids."""
    return pack_documents(docs, tokenizer_path, ids_checksum, "ids_crc32 long")


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document, packed with the tokenizer in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return checksummed_pieces(table(spark, tables_dir, "documents"), path)
