"""Toxicity scores from a learned lexicon that tolerates misspellings.

Terms that stand almost only in toxic documents are learned from labelled rows:
whole words, and beginnings that many such words share. An automaton of the
terms and all their variants at one edit reads every distinct word of a batch
once. Words that are at home in clean documents are never taken for misspellings. A
term between quotation marks counts apart, since reporting an insult isn't the same
as making one. A logistic model weighs the counts; no hit of any kind lowers a score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import texts
from orderflow.llm.frames import held_out, stored, table

SAMPLE_TOXIC = 4000
SAMPLE_CLEAN = 8000
MIN_PREFIX = 4
FUZZY_FROM = 5  # shorter terms must be spelled right
SKEW = 20.0  # times as common in toxic documents
MIN_SHARE = 0.01  # of the toxic documents that hold a term
CONTEXT = 6  # words on either side in which quotation marks count
TOXIC_FROM = 0.7
EDGES = ".,;:!?\"'()[]{}<>«»„“”‘’*_-"
QUOTES = {ord(c) for c in "\"«»„“”"}
NONE, FUZZY, EXACT = 0, 1, 2
# Least weights of the features below: even where few labelled texts misspell or quote a
# term, such hits raise a score somewhat.
LEAST_WEIGHTS = np.array([-np.inf, 0.0, 1.0, 0.5, 0.0, 0.0])
SCORE_SCHEMA = "doc_id long, score double, predicted int"


class TermAutomaton:
    """Levenshtein automaton over a trie of terms, built as words are read.

    A state holds the trie nodes that the letters read so far may have led to,
    each with the edits left. States and steps are kept once worked out.
    """

    def __init__(self, words: list[str], prefixes: list[str], ordinary: Iterable[str] = ()) -> None:
        self.ordinary = frozenset(ordinary)  # never taken for a misspelling
        self.children: list[dict[str, int]] = [{}]
        self.final: dict[int, int] = {}  # node of a whole word -> its length
        self.stems: set[int] = set()
        for term in words:
            self.final[self._insert(term)] = len(term)
        for stem in prefixes:
            self.stems.add(self._insert(stem))
        self.start = self._close({(0, 1)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _insert(self, term: str) -> int:
        node = 0
        for c in term:
            node = self.children[node].setdefault(c, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _close(self, state: set[tuple[int, int]]) -> frozenset:
        """Add what a left-out letter reaches."""
        return frozenset(state | {(child, 0) for node, edits in state if edits for child in self.children[node].values()})

    def _step(self, state: frozenset, c: str) -> frozenset:
        reached = set()
        for node, edits in state:
            if c in self.children[node]:
                reached.add((self.children[node][c], edits))
            if edits:
                reached.add((node, 0))
                reached.update((child, 0) for child in self.children[node].values())
        return self._close(reached)

    def match(self, word: str) -> int:
        """EXACT for a term or an inflected stem, FUZZY for a term at one edit, else NONE."""
        state = self.start
        for c in word:
            after = self.steps.get((state, c))
            if after is None:
                after = self.steps[state, c] = self._step(state, c)
            if not after:
                return NONE
            state = after
            if any(edits and node in self.stems for node, edits in state):
                return EXACT
        found = [edits for node, edits in state if node in self.final and (edits or self.final[node] >= FUZZY_FROM)]
        if found and max(found):
            return EXACT
        return FUZZY if found and word not in self.ordinary else NONE


@dataclass
class ToxicityModel:
    words: list[str]
    prefixes: list[str]
    ordinary: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(6))

    def automaton(self) -> TermAutomaton:
        return TermAutomaton(self.words, self.prefixes, self.ordinary)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def normal(word: str) -> str:
    return word.lower().strip(EDGES)


def _distinct(column: pa.Array) -> tuple[texts.Words, list[str], np.ndarray]:
    """Words of a batch, its distinct ones in normal form, and which one each word is."""
    words = texts.split_words(texts.text_bytes(column))
    _, where, back = np.unique(texts.word_hashes(words), return_index=True, return_inverse=True)
    return words, [normal(words.word(i).decode()) for i in where], back


def features(automaton: TermAutomaton, column: pa.Array) -> np.ndarray:
    """Per text: 1, and logarithms of exact, fuzzy and quoted hits, and whether there is any; hits per 100 words."""
    words, distinct, back = _distinct(column)
    kind = np.array([automaton.match(w) for w in distinct], np.int8)[back] if distinct else np.zeros(0, np.int8)
    doc, n = words.doc(), len(column)
    hits = np.flatnonzero(kind)
    quoted = np.array([_is_quoted(words, doc, i) for i in hits], bool)
    count = lambda at: np.bincount(doc[at], minlength=n)[:n]
    plain = hits[~quoted] if len(hits) else hits
    exact, fuzzy = count(plain[kind[plain] == EXACT]), count(plain[kind[plain] == FUZZY])
    total = np.maximum(1, np.diff(words.first))
    return np.stack(
        [
            np.ones(n), np.log1p(exact), np.log1p(fuzzy), np.log1p(count(hits[quoted]) if len(hits) else exact * 0),
            np.sqrt(100 * exact / total), (exact > 0).astype(float),
        ],
        1,
    )


def _is_quoted(words: texts.Words, doc: np.ndarray, i: int) -> bool:
    """Whether quotation marks open before word ``i`` and close after it, within the context."""
    first, last = words.first[doc[i]], words.first[doc[i] + 1]
    before = b" ".join(words.word(k) for k in range(max(first, i - CONTEXT), i)).decode()
    own = words.word(i).decode()
    after = b" ".join(words.word(k) for k in range(i + 1, min(last, i + 1 + CONTEXT))).decode()
    bare = len(own) - len(own.lstrip(EDGES))
    opened = sum(ord(c) in QUOTES for c in before + own[:bare])
    return opened % 2 == 1 and any(ord(c) in QUOTES for c in own[bare:] + after)


def labelled_sample(docs: DataFrame, labels: DataFrame, toxic: int = SAMPLE_TOXIC, clean: int = SAMPLE_CLEAN) -> DataFrame:
    """text and toxic of about ``toxic`` and ``clean`` documents of either label, picked by a hash of the id."""
    ids = (
        labels.where(F.col("toxic").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sizes = {r["toxic"]: r["count"] for r in ids.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, most in ((1, toxic), (0, clean)):
        share = F.when(F.col("toxic") == label, min(1.0, most / max(1, sizes.get(label, 0)))).otherwise(share)
    picked = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # At most the two sample sizes, so small enough for every task.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def learn_terms(sample: DataFrame) -> tuple[list[str], list[str], list[str]]:
    """Words and beginnings of words that are far more common in toxic documents, and ordinary words like them.

    Ordinary are words at one edit from a term that stand in at least as large a
    share of the clean documents as of the toxic ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, "text"):
                words, distinct, back = _distinct(part.column("text"))
                toxic = part.column("toxic").to_numpy(zero_copy_only=False)
                pairs = np.unique(words.doc() * len(distinct) + back) if distinct else np.zeros(0, np.int64)
                seen: dict[str, list[int]] = {}
                last: dict[str, int] = {}
                for pair in pairs.tolist():
                    doc, word = divmod(pair, len(distinct))
                    term = distinct[word]
                    stems = [f"{term[:k]}*" for k in range(MIN_PREFIX, min(len(term), 9))]
                    for t in (term, *stems):
                        if last.get(t) != doc:
                            last[t] = doc
                            seen.setdefault(t, [0, 0])[int(toxic[doc])] += 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(list(seen), pa.string()),
                        pa.array([v[1] for v in seen.values()], pa.int64()),
                        pa.array([v[0] for v in seen.values()], pa.int64()),
                    ],
                    ["term", "toxic", "clean"],
                )

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return [], [], []
    counts = sample.mapInArrow(count, "term string, toxic long, clean long").groupBy("term")
    counts = stored(counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "toxicity-terms")
    least = max(3, round(MIN_SHARE * n_toxic))
    skewed = (F.col("toxic") >= least) & (F.col("toxic") / n_toxic >= SKEW * (F.col("clean") + 0.5) / n_clean)
    terms = sorted(r["term"] for r in counts.where(skewed).select("term").collect())
    stems = {t[:-1] for t in terms if t.endswith("*")}
    shortest = sorted(s for s in stems if not any(s[:k] in stems for k in range(MIN_PREFIX, len(s))))
    words = [t for t in terms if t and not t.endswith("*")]

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(words, shortest)
        for batch in batches:
            yield batch.filter(pa.array([automaton.match(t) == FUZZY for t in batch.column("term").to_pylist()], pa.bool_()))

    at_home = counts.where((F.col("clean") / n_clean >= F.col("toxic") / n_toxic) & ~F.col("term").endswith("*"))
    ordinary = at_home.select("term").mapInArrow(alike, "term string").collect()
    return words, shortest, sorted(r["term"] for r in ordinary)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn terms and weights from a bounded sample of the labelled documents that aren't held out."""
    sample = stored(labelled_sample(docs, labels).dropDuplicates(["text"]), "toxicity-sample")
    model = ToxicityModel(*learn_terms(sample))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            for part in texts.slices(batch, "text"):
                rows = features(automaton, part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(rows.tolist())], ["toxic", "x"])

    rows = sample.mapInArrow(measure, "toxic int, x array<double>").groupBy("toxic", "x").count().collect()
    if len({r["toxic"] for r in rows}) < 2:
        model.weights = np.array([-3.0, 1.0, 1.0, 0.5, 0.5, 1.0])  # nothing to learn from
        return model
    x, y, n = (np.array([r[c] for r in rows], float) for c in ("x", "toxic", "count"))
    model.weights = fit_bounded(x, y, n, LEAST_WEIGHTS)
    return model


def fit_bounded(x: np.ndarray, y: np.ndarray, n: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Like fit_logistic, with no weight under its least value; those that would be are held there."""
    free = np.ones(len(least), bool)
    while True:
        w = np.where(free, 0.0, least)
        w[free] = fit_logistic(x[:, free], y, n, x[:, ~free] @ w[~free])
        if (w >= least).all():
            return w
        free &= w >= least


def fit_logistic(
    x: np.ndarray, y: np.ndarray, n: np.ndarray, known: np.ndarray | float = 0.0, ridge: float = 0.3, steps: int = 50
) -> np.ndarray:
    """Weights by Newton's method, with a small penalty; row i counts n[i] times and has log-odds ``known`` besides."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[0, 0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w + known, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (n * (y - p)) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and predicted of every row of ``docs``; null texts count as empty.

    Only doc_id and text are read; rows with equal or null ids are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton()
        for batch in batches:
            for part in texts.slices(batch, "text"):
                scores = shared.value.score(features(automaton, part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores), pa.array((scores >= TOXIC_FROM).astype(np.int32))],
                    ["doc_id", "score", "predicted"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORE_SCHEMA)


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of the documents that aren't held out."""
    docs = table(spark, tables_dir, "documents")
    model = train(docs, table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
