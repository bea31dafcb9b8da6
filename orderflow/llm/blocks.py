"""Questions that blocks of documents put to the whole corpus.

Documents are packed into compressed blocks of a few megabytes, written once to
the shared folder. A block asks about its distinct keys, such as hashes of word
windows; keys are dealt to buckets, each bucket answers for all blocks, and the
answer is one bit per key in the order in which the block sent them. So neither
texts nor positions travel with the keys, and however often a key stands in the
corpus, a bucket sees it once per block.

Requests and answers have the columns block, bucket and payload (binary).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm import texts
from orderflow.llm.frames import stored

PAYLOAD_SCHEMA = "block long, bucket int, payload binary"
BLOCKS_PER_BUCKET = 8


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as stored rows (block, data)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 32
        waiting: list[pa.RecordBatch] = []
        size = 0

        def block() -> pa.RecordBatch:
            nonlocal at
            sink = pa.BufferOutputStream()
            rows = pa.Table.from_batches(waiting).combine_chunks()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(rows)
            waiting.clear()
            at += 1
            return pa.RecordBatch.from_arrays([pa.array([at]), pa.array([sink.getvalue().to_pybytes()])], ["block", "data"])

        for batch in batches:
            for part in texts.slices(batch, "text"):
                if waiting and size + part.nbytes > texts.SLICE_BYTES:
                    yield block()
                    size = 0
                waiting.append(part)
                size += part.nbytes
        if waiting:
            yield block()

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, "block long, data binary"), "blocks")


def unpacked(data: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(data.as_buffer()).read_all().combine_chunks().to_batches()[0]


def bucket_count(blocks: DataFrame) -> int:
    """Buckets for the questions of all blocks, each of about the size of a few blocks."""
    least = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, blocks.count() // BLOCKS_PER_BUCKET)


class Question:
    """Whether each of a block's keys stands anywhere else in the corpus.

    With ``narrow``, a bucket compares 32 bits of a key: a cheap first sieve that
    may say yes wrongly once in thousands of times, but never no.
    """

    def __init__(self, keys: np.ndarray, n_buckets: int, narrow: bool = False) -> None:
        self.distinct, self.back, count = np.unique(keys, return_inverse=True, return_counts=True)
        self.repeated = count > 1
        bucket = ((self.distinct >> np.uint64(33)) % np.uint64(n_buckets)).astype(np.int32)
        self.order = np.argsort(bucket, kind="stable")
        self.buckets, self.first = np.unique(bucket[self.order], return_index=True)
        self.type = np.dtype("<u4" if narrow else "<u8")

    def requests(self, block: int) -> pa.RecordBatch:
        keys = self.distinct[self.order].astype(self.type)
        ends = np.append(self.first, len(keys))
        return payload_rows(block, self.buckets, [keys[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)])

    def answered(self, answers: dict[int, bytes]) -> np.ndarray:
        """For each key, whether it stands elsewhere, in this block or another."""
        said = np.zeros(len(self.order), bool)
        ends = np.append(self.first, len(self.order))
        for k, bucket in enumerate(self.buckets.tolist()):
            bits = np.frombuffer(answers[bucket], np.uint8)
            said[self.order[ends[k] : ends[k + 1]]] = np.unpackbits(bits, count=int(ends[k + 1] - ends[k]))
        return (said | self.repeated)[self.back]


def payload_rows(block, bucket, payload: list[bytes]) -> pa.RecordBatch:
    n = len(payload)
    blocks = pa.array(np.full(n, block, np.int64) if np.isscalar(block) else block, pa.int64())
    return pa.RecordBatch.from_arrays(
        [blocks, pa.array(bucket, pa.int32()), pa.array(payload, pa.binary())], ["block", "bucket", "payload"]
    )


def _seen_elsewhere(payloads: list[bytes], kind: np.dtype) -> list[bytes]:
    parts = [np.frombuffer(p, kind) for p in payloads]
    _, back, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    return [np.packbits(p).tobytes() for p in np.split(count[back] > 1, np.cumsum([len(p) for p in parts])[:-1])]


def answer_keys(requests: DataFrame, narrow: bool = False) -> DataFrame:
    kind = np.dtype("<u4" if narrow else "<u8")
    return answer(requests, lambda payloads: _seen_elsewhere(payloads, kind))


def answer(requests: DataFrame, respond: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """Stored answers: ``respond`` gets all payloads of a bucket and returns one for each."""

    def bucket(rows: pa.Table) -> pa.Table:
        replies = respond(rows.column("payload").to_pylist())
        return pa.Table.from_batches([payload_rows(rows.column("block").to_numpy(), rows.column("bucket").to_numpy(), replies)])

    return stored(requests.groupBy("bucket").applyInArrow(bucket, PAYLOAD_SCHEMA), "answers")


def each_block(
    blocks: DataFrame, rounds: list[DataFrame], work: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run ``work(block, documents, answers of round 1, answers of round 2, ...)`` on every block."""
    joined, n_rounds = blocks, len(rounds)
    for k, answers in enumerate(rounds):
        own = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "payload")).alias(f"round{k}"))
        joined = joined.join(own.hint("shuffle_hash"), "block", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                said = [
                    {x["bucket"]: x["payload"] for x in batch.column(f"round{k}")[i].as_py() or []} for k in range(n_rounds)
                ]
                yield from work(batch.column("block")[i].as_py(), unpacked(batch.column("data")[i]), *said)

    return joined.mapInArrow(run, schema)
