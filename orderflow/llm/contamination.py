"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a benchmark item if enough of the item's words
can be tiled with passages of the document. Tiles never overlap and may stand in
any order, so a passage whose sentences were moved around is still caught.

Seeds, the runs of MIN_TILE words of an item, lead from documents to items. An
item's commonest seeds are left out of that search as long as they cover less of it
than a hit needs, so a phrase that thousands of items share pairs no document with
them. Only pairs whose seeds cover enough of the item are tiled: the longest shared
run of unmarked words is found with rolling hashes and marked, again and again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import texts
from orderflow.llm.frames import table

MIN_TILE = 5
MIN_COVERAGE = 0.5
WHOLE_BELOW = 8  # words; shorter items must be found whole
BLOCK_BYTES = 32 << 20
FILTER_BITS = 20
CHUNK = 1 << 20  # numbers that one step works on at most, or those of one text
HIT_SCHEMA = (
    "doc_id long, item_id long, coverage double, "
    "tiles array<struct<doc_word: int, item_word: int, length: int>>"
)


def normal_words(column: pa.Array) -> tuple[texts.Words, np.ndarray]:
    """Words in lower case without ASCII punctuation, and their hashes."""
    words = texts.split_words(texts.text_bytes(pc.utf8_lower(column)), texts.PUNCTUATION)
    return words, texts.word_hashes(words)


def _chunks(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive parts whose sizes add up to at most CHUNK, or single elements."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        base = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, base + CHUNK, side="right")))
        yield slice(at, stop)
        at = stop


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (sizes[0] numbers), then the same from first[1] on, and so forth."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


@dataclass
class SeedIndex:
    """The runs to look for, and which items each one leads to."""

    item_ids: list
    keys: np.ndarray  # word hashes of all items
    first: np.ndarray  # item i has the words first[i]:first[i + 1]
    needed: np.ndarray  # words of each item that a document must cover
    seeds: np.ndarray  # distinct hashes of runs of MIN_TILE words, sorted
    seed_at: np.ndarray  # number of the seed that starts at each word, or -1
    items: np.ndarray  # seed s leads to items[item_of[s]:item_of[s + 1]]
    item_of: np.ndarray
    filter: np.ndarray  # which low bits of a hash some seed has
    short: dict[tuple[int, ...], list[int]]  # items too short for a seed, by their words

    @classmethod
    def build(cls, ids: list, column: pa.Array) -> SeedIndex:
        words, keys = normal_words(column)
        first, sizes = words.first, np.diff(words.first)
        needed = np.where(sizes < WHOLE_BELOW, sizes, np.ceil(MIN_COVERAGE * sizes)).astype(np.int64)
        at = texts.fits(first, MIN_TILE)
        seeds, number = np.unique(texts.window_hashes(keys, MIN_TILE)[at], return_inverse=True)
        seed_at = np.full(len(keys), -1)
        seed_at[at] = number
        present = np.zeros(1 << FILTER_BITS, bool)
        present[seeds & np.uint64((1 << FILTER_BITS) - 1)] = True
        item = words.doc()[at]
        links = np.unique(number * len(ids) + item)
        kept = cls._leading(first, needed, at, item, np.bincount(links // max(1, len(ids)), minlength=len(seeds))[number])
        links = np.unique(number[kept] * len(ids) + item[kept])
        item_of = np.searchsorted(links, np.arange(len(seeds) + 1) * len(ids))
        short: dict[tuple[int, ...], list[int]] = {}
        for i in np.flatnonzero((sizes > 0) & (sizes < MIN_TILE)).tolist():
            short.setdefault(tuple(keys[first[i] : first[i + 1]].tolist()), []).append(i)
        return cls(ids, keys, first, needed, seeds, seed_at, links % max(1, len(ids)), item_of, present, short)

    @staticmethod
    def _leading(first: np.ndarray, needed: np.ndarray, at: np.ndarray, item: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """Which runs to search by: all but the commonest of each item that together cover fewer words than needed."""
        order = np.lexsort((at, -spread, item))
        rank = np.empty(len(at), np.int64)
        begins = np.searchsorted(item[order], np.arange(len(needed)))
        rank[order] = np.arange(len(at)) - begins[item[order]]
        # The commonest run over each word; the needed-th smallest of an item says where to stop.
        over = np.full(first[-1] + MIN_TILE, first[-1] + 1)
        for k in range(MIN_TILE):
            over[at + k] = np.minimum(over[at + k], rank)
        over = over[: first[-1]]
        words_of = np.repeat(np.arange(len(needed)), np.diff(first))
        sorted_over = over[np.lexsort((over, words_of))]
        return rank >= sorted_over[first[item] + needed[item] - 1]

    def candidates(self, words: texts.Words, keys: np.ndarray) -> Iterator[tuple[int, int]]:
        """(text, item) pairs whose shared seeds cover enough of the item."""
        if not len(self.seeds):
            return
        runs = texts.window_hashes(keys, MIN_TILE)
        at = texts.fits(words.first, MIN_TILE)
        at = at[self.filter[runs[at] & np.uint64((1 << FILTER_BITS) - 1)]]
        seed = np.minimum(np.searchsorted(self.seeds, runs[at]), len(self.seeds) - 1)
        known = self.seeds[seed] == runs[at]
        text = np.searchsorted(words.first, at[known], side="right") - 1
        held = np.unique(text * len(self.seeds) + seed[known])  # each text with each of its seeds
        text, seed = np.divmod(held, len(self.seeds))
        leads = self.item_of[seed + 1] - self.item_of[seed]
        for some in _chunks(np.bincount(text, leads).astype(np.int64)):
            part = slice(*np.searchsorted(text, [some.start, some.stop]))
            found = self.items[_ranges(self.item_of[seed[part]], leads[part])]
            pairs = np.unique(np.repeat(text[part], leads[part]) * len(self.item_ids) + found)
            yield from self._covered(held, pairs)

    def _covered(self, held: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[int, int]]:
        """Those of the pairs in which the seeds of the text cover enough words of the item."""
        texts_of, items = np.divmod(pairs, len(self.item_ids))
        sizes = np.diff(self.first)[items]
        for part in _chunks(sizes):
            seed = self.seed_at[_ranges(self.first[items[part]], sizes[part])]
            wanted = np.repeat(texts_of[part], sizes[part]) * len(self.seeds) + seed
            shared = (seed >= 0) & (held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted)
            marked = texts.covered(np.flatnonzero(shared), MIN_TILE, len(seed)).astype(np.int64)
            count = np.add.reduceat(marked, np.cumsum(sizes[part]) - sizes[part])
            enough = count >= self.needed[items[part]]
            yield from zip(texts_of[part][enough].tolist(), items[part][enough].tolist(), strict=True)


def tile(doc: np.ndarray, item: np.ndarray, least: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Greedy tiling of ``item`` with runs of ``doc``: (place in doc, place in item, length)."""
    tiles: list[tuple[int, int, int]] = []
    free_doc, free_item = np.ones(len(doc), bool), np.ones(len(item), bool)

    def runs(keys: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.append(0, np.cumsum(~free))
        at = np.flatnonzero(taken[size:] == taken[:-size])
        return at, texts.window_hashes(keys, size)[at]

    def shared(size: int) -> bool:
        return len(np.intersect1d(runs(doc, free_doc, size)[1], runs(item, free_item, size)[1])) > 0

    high = min(len(doc), len(item))
    while high >= least and shared(least):
        low = least  # the longest shared run: a shared run holds shared runs of every smaller size
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if shared(middle) else (low, middle - 1)
        at_doc, in_doc = runs(doc, free_doc, low)
        places: dict[int, list[int]] = {}
        for place, key in zip(at_doc[::-1].tolist(), in_doc[::-1].tolist(), strict=True):
            places.setdefault(key, []).append(place)
        for j, key in zip(*(x.tolist() for x in runs(item, free_item, low)), strict=True):
            while (found := places.get(key)) and free_item[j : j + low].all():
                i = found.pop()
                if free_doc[i : i + low].all():
                    tiles.append((i, j, low))
                    free_doc[i : i + low] = free_item[j : j + low] = False
        high = low
    return tiles


def find_in_batch(index: SeedIndex, column: pa.Array, once: bool = False) -> Iterator[tuple[int, int, float, list]]:
    """(text, item, coverage, tiles) of every contaminated text, or only its first item with ``once``."""
    words, keys = normal_words(column)
    last = -1  # the pairs come in order of texts
    for text, item in index.candidates(words, keys):
        if once and text == last:
            continue
        a, b = index.first[item], index.first[item + 1]
        tiles = tile(keys[words.first[text] : words.first[text + 1]], index.keys[a:b])
        covered = sum(t[2] for t in tiles)
        if covered >= index.needed[item]:
            last = text
            yield text, item, covered / float(b - a), tiles
    sizes = np.diff(words.first)
    for text in np.flatnonzero((sizes > 0) & (sizes < MIN_TILE)).tolist() if index.short else ():
        same = index.short.get(tuple(keys[words.first[text] : words.first[text + 1]].tolist()), [])
        for item in same[:1] if once else same:
            yield text, item, 1.0, [(0, 0, int(sizes[text]))]


def seed_indexes(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[SeedIndex]:
    """Indexes over blocks of the benchmark, each of about ``block_bytes`` of text.

    Only one block at a time is held on the driver and sent to the tasks, so the
    benchmark may be of any size; the documents are read once per block.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        yield SeedIndex.build(block["item_id"].to_pylist(), block["text"].combine_chunks())


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains, with the tiles.

    An item of under WHOLE_BELOW words must stand in the document in one piece, and
    one of under MIN_TILE words must be all that the document says. Null texts and
    those without words match nothing. Repeated rows are reported each.
    """
    found = docs.sparkSession.createDataFrame([], HIT_SCHEMA)
    for index in seed_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            kind = pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("length", pa.int32())]))
            for batch in batches:
                for part in texts.slices(batch, "text"):
                    hits = list(find_in_batch(shared.value, part.column("text")))
                    ids = part.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64()))
                    tiles = [[dict(zip(("doc_word", "item_word", "length"), t, strict=True)) for t in h[3]] for h in hits]
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids,
                            pa.array([shared.value.item_ids[h[1]] for h in hits], pa.int64()),
                            pa.array([h[2] for h in hits], pa.float64()),
                            pa.array(tiles, kind),
                        ],
                        ["doc_id", "item_id", "coverage", "tiles"],
                    )

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, HIT_SCHEMA))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    for index in seed_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in texts.slices(batch, "text"):
                    clean = np.ones(part.num_rows, bool)
                    clean[[h[0] for h in find_in_batch(shared.value, part.column("text"), once=True)]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that contain items of ``benchmark``, with the passages found."""
    return contaminated_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
