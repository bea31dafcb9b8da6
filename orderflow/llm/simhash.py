"""Near-duplicate documents by SimHash fingerprints and covering hashing.

A fingerprint bit is set if it is set in over half of the hashes of the text's
word shingles. Two documents are linked if their fingerprints differ in at most
``radius`` bits. The tables that find such pairs keep structured sets of bits:
for any ``radius`` differing bits some table keeps none of them, so every pair
within the radius meets in some table, for certain.

Equal fingerprints are one node from the start. Within a table's bucket, links
are found by searching outwards from one fingerprint at a time, so a bucket of m
fingerprints yields fewer than m links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import texts
from orderflow.llm.components import connected_components
from orderflow.llm.frames import free_name, stored, table

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _rotate(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def xxh64(data: np.ndarray, start: np.ndarray, size: np.ndarray, seed: int = SEED) -> np.ndarray:
    """XXH64 of data[start[i]:start[i] + size[i]] for all i; ``data`` is padded at the end."""
    lanes = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    halves = np.ndarray((len(data) - 3,), "<u4", data, strides=(1,))
    with np.errstate(over="ignore"):
        seed = np.uint64(seed)
        out = np.full(len(start), seed + _P5)
        at, left = start.copy(), size.copy()
        todo = np.flatnonzero(size >= 32)
        if len(todo):
            acc = [np.full(len(todo), s) for s in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
            on = np.arange(len(todo))
            while len(on):
                rows = todo[on]
                for k in range(4):
                    acc[k][on] = _rotate(acc[k][on] + lanes[at[rows] + 8 * k] * _P2, 31) * _P1
                at[rows] += 32
                left[rows] -= 32
                on = on[left[rows] >= 32]
            h = _rotate(acc[0], 1) + _rotate(acc[1], 7) + _rotate(acc[2], 12) + _rotate(acc[3], 18)
            for a in acc:
                h = (h ^ (_rotate(a * _P2, 31) * _P1)) * _P1 + _P4
            out[todo] = h
        out += size.astype(np.uint64)
        while len(todo := np.flatnonzero(left >= 8)):
            out[todo] = _rotate(out[todo] ^ (_rotate(lanes[at[todo]] * _P2, 31) * _P1), 27) * _P1 + _P4
            at[todo] += 8
            left[todo] -= 8
        todo = np.flatnonzero(left >= 4)
        out[todo] = _rotate(out[todo] ^ (halves[at[todo]].astype(np.uint64) * _P1), 23) * _P2 + _P3
        at[todo] += 4
        left[todo] -= 4
        while len(todo := np.flatnonzero(left > 0)):
            out[todo] = _rotate(out[todo] ^ (data[at[todo]].astype(np.uint64) * _P5), 11) * _P1
            at[todo] += 1
            left[todo] -= 1
        out = (out ^ (out >> np.uint64(33))) * _P2
        out = (out ^ (out >> np.uint64(29))) * _P3
        return out ^ (out >> np.uint64(32))


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per group hashes[first[i]:first[i + 1]], the bits set in over half; 0 for an empty group."""
    out = np.zeros(len(first) - 1, np.uint64)
    n = np.diff(first)
    groups = np.flatnonzero(n)
    if not len(groups):
        return out
    # Four 16-bit counters in one number; groups are cut so that none overflows.
    cuts = np.unique(np.concatenate([first[:-1][groups], *(np.arange(first[g], first[g + 1], 60_000) for g in groups[n[groups] > 60_000])]))
    owner = np.searchsorted(first[groups], cuts, side="right") - 1
    lane = np.uint64(0x0001000100010001)
    for bit in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lane, cuts)
        for k in range(4):
            counted = (sums >> np.uint64(16 * k)) & np.uint64(0xFFFF)
            total = counted if len(cuts) == len(groups) else np.bincount(owner, counted, len(groups))
            out[groups] |= (2 * total > n[groups]).astype(np.uint64) << np.uint64(bit + 16 * k)
    return out


def fingerprints(column: pa.Array, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of every text."""
    split = [(t or "").encode().lower().split() for t in column.to_pylist()]
    data = np.frombuffer(b" ".join(b" ".join(w) for w in split if w) + bytes(64), np.uint8)
    counts = np.array([len(w) for w in split])
    first = np.append(0, np.cumsum(counts))
    solid = data[: len(data) - 64] != 32
    edges = np.flatnonzero(~solid)
    begin = np.append(0, edges + 1)[: first[-1]]
    end = np.append(edges, len(solid))[: first[-1]]
    shingles = np.where(counts == 0, 0, np.maximum(1, counts - width + 1))
    starts = np.append(0, np.cumsum(shingles))
    word = np.repeat(first[:-1] - starts[:-1], shingles) + np.arange(starts[-1])
    last = word + np.repeat(np.minimum(counts, width), shingles) - 1
    return majority_bits(xxh64(data, begin[word], end[last] - begin[word]), starts)


def covering_masks(radius: int = RADIUS, bits: int = 64) -> list[int]:
    """2 ** (radius + 1) - 1 bit masks, one of which avoids any given ``radius`` bits.

    Every bit gets a nonzero vector of radius + 1 bits, and mask v keeps the bits
    whose vector has an odd product with v. Some v is orthogonal to the vectors of
    any ``radius`` bits, so its mask keeps none of them.
    """
    n = 1 << (radius + 1)
    vectors = [1 + i % (n - 1) for i in range(bits)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, n)]


def _near(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each run of equal keys, what pairs within the radius connect."""
    left, right = [], []
    edges = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
    size = np.diff(edges)
    two = edges[:-1][size == 2]
    near = np.bitwise_count(prints[two] ^ prints[two + 1]) <= radius
    left.append(prints[two[near]])
    right.append(prints[two[near] + 1])
    for i in np.flatnonzero(size > 2):
        rest, reached = prints[edges[i] : edges[i + 1]], []
        while len(rest) or reached:
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            centre = reached.pop()
            close = np.bitwise_count(rest ^ centre) <= radius
            if close.any():
                left.append(np.full(int(close.sum()), centre))
                right.append(rest[close])
                reached.extend(rest[close])
                rest = rest[~close]
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``fp``) that join all pairs within the radius."""
    signed = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    met = prints.select(
        "fp", F.explode(F.array(*(F.xxhash64(F.lit(t), F.col("fp").bitwiseAND(F.lit(m))) for t, m in enumerate(signed)))).alias("key")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:  # sorted by key; the last bucket may go on in the next batch
            keys = np.concatenate([held_keys, batch.column("key").to_numpy()])
            fps = np.concatenate([held, batch.column("fp").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            held_keys, held = keys[whole:], fps[whole:]
            if whole:
                yield _links(*_near(keys[:whole], fps[:whole], radius))
        if len(held):
            yield _links(*_near(held_keys, held, radius))

    return met.repartition("key").sortWithinPartitions("key").mapInArrow(search, "a long, b long")


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def fingerprinted(docs: DataFrame, width: int = SHINGLE_WORDS, **also: Column) -> DataFrame:
    """doc_id, the numbers named in ``also`` and fingerprint ``fp`` (signed) of every row."""
    names = ["doc_id", *also]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, "text", texts.SLICE_BYTES // 2):
                fp = fingerprints(part.column("text"), width).view(np.int64)
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(fp)], [*names, "fp"])

    read = docs.select(F.col("doc_id").cast("long"), *(c.alias(n) for n, c in also.items()), "text")
    return read.mapInArrow(measure, ", ".join(f"{n} long" for n in [*names, "fp"]))


def _placed(nodes: DataFrame, radius: int) -> DataFrame:
    """``nodes``, one row for every fingerprint, with the ``component`` that links lead to."""
    component = connected_components(near_links(nodes, radius)).withColumnRenamed("node", "fp")
    return nodes.join(component, "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def grouped(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fp and component_id, the smallest doc_id that links lead to, of every row.

    Null texts count as empty; all texts without words share fingerprint zero.
    Rows without an id take part; a group of only such rows has a null component.
    """
    prints = stored(fingerprinted(docs, width), "fingerprints")
    placed = _placed(stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "nodes"), radius)
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = placed.join(smallest, "component").select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns.

    The row with the smallest doc_id of a group stays, or one without an id if no
    row has one. Of several such rows that with the smallest text hash stays, and
    of repeated rows one.
    """
    row = free_name(docs, "_row")
    # Numbers are given once and stored, since a second reading may number the rows differently.
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    prints = fingerprinted(rows, width, digest=F.xxhash64("text"), row=F.col(row))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "digest", "row")
    nodes = stored(prints.groupBy("fp").agg(F.min(order).alias("least")), "nodes")
    first = _placed(nodes, radius).groupBy("component").agg(F.min("least").alias("least")).select(F.col("least.row").alias(row))
    return rows.join(first, row, "left_semi").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = grouped(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
