"""Language identification, word first.

A known word adds its log frequency in each language. An unseen word backs off
to its characters: every position counts the longest known n-gram that ends
there, from four characters down to one. The language with the highest total
wins, and the score is its share of the total probability.

Word and n-gram frequencies are counted by Spark from a bounded sample of
labelled documents and sent to the tasks as sorted arrays of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import texts
from orderflow.llm.frames import held_out, stored, table

DOCS_PER_LANGUAGE = 1500
MIN_COUNT = 3
MAX_GRAM = 4
EDGE = "\x02"  # stands before and after a word in its n-grams
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
PRED_SCHEMA = "doc_id long, lang_pred string, score double"


@dataclass
class LanguageModel:
    languages: list[str]
    words: np.ndarray  # sorted hashes
    word_scores: np.ndarray  # log frequency of words[i] in each language
    grams: list[np.ndarray]  # for n-grams of 1, 2, ... characters
    gram_scores: list[np.ndarray]
    floor: np.ndarray  # of a character never seen


def sampled(docs: DataFrame, most: int = DOCS_PER_LANGUAGE) -> DataFrame:
    """About ``most`` different texts of every language, chosen by a hash of the text; all, if it has fewer."""
    sizes = docs.groupBy("lang").agg(F.count("*").alias("size"))  # one row for each language
    place = F.xxhash64("text").cast("double") / F.lit(2.0**64) + 0.5
    picked = docs.join(F.broadcast(sizes), "lang").where(place <= F.lit(float(most)) / F.col("size"))
    return picked.withColumn("place", place).dropDuplicates(["lang", "place"]).select("lang", "text")


def count_terms(sample: DataFrame, languages: list[str]) -> DataFrame:
    """kind, key and n0, n1, ...: how often each word (kind 0) and n-gram (kind n) occurs in each language."""
    number = {language: i for i, language in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, "text"):
                lang = np.array([number[x] for x in part.column("lang").to_pylist()], np.int64)
                words = texts.split_words(texts.text_bytes(part.column("text")))
                hashes, where, back = np.unique(texts.word_hashes(words), return_index=True, return_inverse=True)
                pairs, n = np.unique(back * len(number) + lang[words.doc()], return_counts=True)
                word, lang = np.divmod(pairs, len(number))
                yield _counts(0, hashes[word], lang, n)
                chars, owner = _characters(words, where[word])
                for size in range(1, MAX_GRAM + 1):
                    ends, grams = _grams(chars, owner, size)
                    keys, at = np.unique(grams, return_inverse=True)
                    pairs, at = np.unique(at * len(number) + lang[owner[ends]], return_inverse=True)
                    total = np.bincount(at, n[owner[ends]], len(pairs)).astype(np.int64)
                    yield _counts(size, keys[pairs // len(number)], pairs % len(number), total)

    counts = sample.mapInArrow(count, "kind int, key long, lang int, n long")
    of = [F.coalesce(F.sum(F.when(F.col("lang") == i, F.col("n"))), F.lit(0)).alias(f"n{i}") for i in number.values()]
    return counts.groupBy("kind", "key").agg(*of)


def _counts(kind: int, keys: np.ndarray, lang: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = [np.full(len(keys), kind, np.int32), keys.view(np.int64), lang.astype(np.int32), n]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["kind", "key", "lang", "n"])


def train(docs: DataFrame, most: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of about ``most`` texts of every language.

    Only words and n-grams that occur often enough to be kept leave Spark.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sample = stored(sampled(labelled, most), "language-sample")
    languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    if not languages:
        empty = np.zeros((0, 0), np.float32)
        return LanguageModel([], np.zeros(0, np.uint64), empty, [], [], np.zeros(0, np.float32))
    counts = stored(count_terms(sample, languages), "language-counts")
    names = [f"n{i}" for i in range(len(languages))]
    sums = counts.groupBy("kind").agg(F.count("*").alias("distinct"), *[F.sum(c).alias(c) for c in names])
    totals = {r["kind"]: np.array([r[c] for c in names]) + 0.5 * r["distinct"] for r in sums.collect()}
    often = sum(F.col(c) for c in names) >= F.when(F.col("kind") == 1, 1).otherwise(MIN_COUNT)
    kept = counts.where(often).toArrow()
    kinds, keys = kept["kind"].to_numpy(), kept["key"].to_numpy().view(np.uint64)
    found = np.stack([kept[c].to_numpy() for c in names], 1)
    learned = []
    for kind in range(MAX_GRAM + 1):
        rows = np.flatnonzero(kinds == kind)
        rows = rows[np.argsort(keys[rows])]
        total = totals.get(kind, np.ones(len(languages)))
        learned.append((keys[rows], np.log((found[rows] + 0.5) / total).astype(np.float32)))
    floor = np.log(0.5 / totals.get(1, np.ones(len(languages)))).astype(np.float32)
    return LanguageModel(languages, *learned[0], [k for k, _ in learned[1:]], [s for _, s in learned[1:]], floor)


def _characters(words: texts.Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the given words in lower case with an edge on both sides, and their word."""
    spelled = [f"{EDGE}{words.word(i).decode().lower()}{EDGE}" for i in which]
    chars = np.frombuffer("".join(spelled).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return chars, np.repeat(np.arange(len(spelled)), [len(x) for x in spelled])


def _grams(chars: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(last position, hash) of every n-gram that lies within one word."""
    if len(chars) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ends = np.arange(size - 1, len(chars))
    inside = owner[ends] == owner[ends - size + 1]
    hashes = texts.window_hashes(texts.mix(chars, np.full(len(chars), size, np.uint64)), size)
    return ends[inside], hashes[inside]


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), bool)


def _word_scores(model: LanguageModel, words: texts.Words, hashes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Scores of the words ``which``: known words by themselves, others by their n-grams."""
    out = np.zeros((len(which), len(model.languages)), np.float32)
    at, known = _found(model.words, hashes)
    out[known] = model.word_scores[at[known]]
    unseen = np.flatnonzero(~known)
    if len(unseen):
        chars, owner = _characters(words, which[unseen])
        best = np.tile(model.floor, (len(chars), 1))
        for size, (keys, scores) in enumerate(zip(model.grams, model.gram_scores, strict=True), 1):
            ends, grams = _grams(chars, owner, size)
            at, hit = _found(keys, grams)
            best[ends[hit]] = scores[at[hit]]
        first = np.searchsorted(owner, np.arange(len(unseen)))
        out[unseen] = np.add.reduceat(best, first, axis=0) / np.diff(np.append(first, len(chars)))[:, None]
    return out


def predict_batch(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of every text."""
    words = texts.split_words(texts.text_bytes(column))
    hashes, where, back = np.unique(texts.word_hashes(words), return_index=True, return_inverse=True)
    n = len(column)
    if not model.languages:
        return [UNKNOWN] * n, np.zeros(n)
    per_word = _word_scores(model, words, hashes, where) if len(hashes) else np.zeros((0, len(model.languages)))
    per_word = per_word - per_word.max(1, keepdims=True) if len(per_word) else per_word
    total = np.stack([np.bincount(words.doc(), per_word[back, k], n) for k in range(len(model.languages))], 1)
    total -= total.max(1, keepdims=True)
    share = 1 / np.exp(total).sum(1)
    best = total.argmax(1)
    found, score = [], np.zeros(n)
    for i, text in enumerate(column.to_pylist()):
        letters = text is not None and LETTER.search(text) is not None
        found.append(model.languages[best[i]] if letters else UNKNOWN)
        score[i] = share[i] if letters else 0.0
    return found, score


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every row of ``docs``; only doc_id and text are read.

    A text that is null or has no letter gets the language ``und`` and score 0;
    so does every text if no labelled text was there to learn from. Ties go to
    the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, "text"):
                langs, scores = predict_batch(shared.value, part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, PRED_SCHEMA)


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that aren't held out."""
    docs = table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
