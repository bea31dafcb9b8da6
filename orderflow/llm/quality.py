"""Document quality by weak supervision.

Simple rules each vote that a text is prose, vote that it is junk, or abstain.
Expectation-maximisation over the counts of vote patterns estimates how far
each rule can be trusted, and a document is kept if the posterior probability
of prose is at least one half. No vote weighs more than the share of prose, so no
rule can reject a document alone, apart from the two hard limits on length and
repetition. A trait that is far out of the ordinary breaks a second, stricter rule.

Everything is computed with DataFrame functions. The estimation sees one row
per vote pattern, whose number depends on the rules alone, whatever the size
of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.frames import free_name, stored, table

# Members of character classes in regular expressions.
SPACES = r" \t\n\x0B\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = r"\p{Lu}"
STOPS = ".,;:"
CRIES = "!?"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_FROM = 0.5
PROSE_SHARE = 0.8
MAX_ODDS = 1.3  # of one vote, in logarithms; under log(0.8 / 0.2)
# Starting chances that a rule votes junk, abstains or votes prose, on prose and on junk.
START_PROSE = [0.01, 0.54, 0.45]
START_JUNK = [0.30, 0.50, 0.20]
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column of measures, and the name of that column.

    A null text counts as one without words.
    """
    words, grams, marks, out = (free_name(docs, n) for n in ("_words", "_grams", "_marks", "_measures"))

    def count(characters: str) -> Column:
        return F.length(F.regexp_replace(marks, f"[^{characters}]+", "")).cast("long")

    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    # One pass leaves the characters that are counted below; each count then reads only those.
    split = docs.withColumn(words, F.filter(F.split(body, f"[{SPACES}]+"), lambda w: w != "")).withColumn(
        marks, F.regexp_replace(body, f"[^{SPACES}{SYMBOLS}{CAPITALS}{STOPS}{CRIES}]+", "")
    )
    n = F.size(words)
    split = split.withColumn(
        grams,
        F.when(
            n >= 3,
            F.transform(
                F.slice(words, 1, F.greatest(n - 2, F.lit(1))),
                lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    measures = F.struct(
        n.cast("long").alias("n_words"),
        (F.length(body) - count(SPACES)).alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col(grams)).alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        count(CAPITALS).alias("n_capitals"),
        count(STOPS).alias("n_marks"),
        count(CRIES).alias("n_cries"),
    )
    return split.withColumn(out, measures).drop(words, grams, marks), out


def _repeated_words(grams: Column) -> Column:
    """Words covered by three-word windows that occur more than once in the text."""
    placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    # A window repeats if a neighbour in sorted order has the same hash.
    repeats = F.aggregate(
        F.array(placed),
        F.array().cast("array<int>"),
        lambda _, s: F.sort_array(
            F.transform(
                F.filter(
                    s,
                    lambda x, k: (F.get(s, k - 1)["g"] == x["g"]) | F.coalesce(F.get(s, k + 1)["g"] == x["g"], F.lit(False)),
                ),
                lambda x: x["i"],
            )
        ),
    )
    covered = F.aggregate(
        repeats,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")).otherwise(covered)


def votes(m: Column) -> list[Column]:
    """One vote per rule: 1 for prose, -1 for junk, 0 to abstain.

    Most rules look for one kind of junk and abstain when they do not see it;
    their silence is no praise. Ratios of empty texts are undefined: abstain.
    """
    words = F.nullif(m["n_words"], F.lit(0)).cast("double")
    chars = F.nullif(m["word_chars"], F.lit(0)).cast("double")
    lines = F.nullif(m["n_lines"], F.lit(0)).cast("double")
    word_length, stops = m["word_chars"] / words, m["n_marks"] / words
    odd = [
        (word_length < 2.5) | (word_length > 14),
        (word_length < 1.5) | (word_length > 25),
    ]
    # What is odd, and what is far out of the ordinary.
    for share, much, very_much in (
        (m["n_symbols"] / words, 0.2, 0.35),
        (m["n_dup_lines"] / lines, 0.5, 0.8),
        (m["n_repeat_words"] / words, 0.5, 0.8),
        (m["n_capitals"] / chars, 0.4, 0.8),
        (m["n_cries"] / words, 0.4, 0.8),
    ):
        odd += [share > much, share > very_much]
    rhythm = F.when(stops.between(0.03, 0.4), 1).when((stops < 0.01) | (stops > 0.8), -1).otherwise(0)
    return [*(F.when(sign, -1).otherwise(0) for sign in odd), rhythm]


@dataclass
class RuleModel:
    """log_odds[r][v + 1]: what vote v of rule r adds to the log-odds of prose."""

    prior: float
    log_odds: list[list[float]]

    def posterior(self, cast: list[Column]) -> Column:
        total = F.lit(self.prior)
        for vote, odds in zip(cast, self.log_odds, strict=True):
            total = total + F.when(vote == -1, odds[0]).when(vote == 0, odds[1]).otherwise(odds[2])
        return 1 / (1 + F.exp(-total))


def fit_rules(patterns: list[tuple[tuple[int, ...], int]], n_rules: int, rounds: int = 50) -> RuleModel:
    """Estimate from (votes, number of documents) how far each rule can be trusted.

    Expectation-maximisation with a fixed share of prose. The starting chances
    weigh as much as the documents do: junk comes in unrelated kinds, and without
    that weight the two classes would settle on two kinds of junk. A rule that
    fires on much of everything still loses its say. An abstention counts for
    nothing, so a document that two rules accuse isn't cleared by rules that look
    for other kinds of junk. A single accusation never outweighs the share of prose.
    """
    start = {True: START_PROSE, False: START_JUNK}
    given = {side: [start[side]] * n_rules for side in start}
    prior = math.log(PROSE_SHARE / (1 - PROSE_SHARE))
    odds: list[list[float]] = []
    for _ in range(rounds):
        before = odds
        odds = [
            [max(-MAX_ODDS, min(MAX_ODDS, math.log(g / b))) if v else 0.0 for v, g, b in zip((-1, 0, 1), given[True][r], given[False][r], strict=True)]
            for r in range(n_rules)
        ]
        if odds == before:
            break
        prose = [(p, n, 1 / (1 + math.exp(-prior - sum(odds[r][v + 1] for r, v in enumerate(p))))) for p, n in patterns]
        for side in start:
            weighted = [(p, n * (good if side else 1 - good)) for p, n, good in prose]
            mass = sum(w for _, w in weighted) or 1.0
            given[side] = [
                [(sum(w for p, w in weighted if p[r] == v) / mass + start[side][v + 1]) / 2 for v in (-1, 0, 1)]
                for r in range(n_rules)
            ]
    return RuleModel(prior, odds)


def fit_on(measures: DataFrame, column: str) -> RuleModel:
    """Count the vote patterns of all documents and estimate the rules from them."""
    cast = votes(F.col(column))
    names = [f"v{r}" for r in range(len(cast))]
    counts = measures.select(*(v.alias(n) for v, n in zip(cast, names, strict=True))).groupBy(*names).count()
    rows = sorted((tuple(r[n] for n in names), r["count"]) for r in counts.collect())
    return fit_rules(rows, len(cast))


def verdict(m: Column, model: RuleModel) -> tuple[Column, Column, Column]:
    """(fails a hard limit, posterior probability of prose, kept) of a struct of measures."""
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    posterior = model.posterior(votes(m))
    return failed, posterior, ~failed & (posterior >= KEEP_FROM)


def judge_documents(docs: DataFrame) -> DataFrame:
    """doc_id, measures, base_failed, prose_probability and kept of every document.

    Rows with equal or null ids are judged one by one; an empty table gives an
    empty result. Columns other than doc_id and text are not read.
    """
    frame, m = measured(docs.select("doc_id", "text"))
    kept_measures = stored(frame.select("doc_id", m), "measures")
    failed, posterior, kept = verdict(F.col(m), fit_on(kept_measures, m))
    return kept_measures.select(
        "doc_id",
        *(F.col(m)[c].alias(c) for c in MEASURES),
        failed.alias("base_failed"),
        kept.alias("kept"),
        posterior.alias("prose_probability"),
    )


def keep_prose(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with the same columns.

    The texts are read twice, once to estimate the rules and once to apply
    them, so that they need not be written or shuffled.
    """
    frame, m = measured(docs)
    model = fit_on(frame.select(m), m)
    # A filter moves below computed columns and would repeat them for every
    # mention; it can't move below an explode, so each text is measured once.
    once = free_name(frame, "_once")
    frame = frame.select(*docs.columns, F.explode(F.array(m)).alias(once))
    return frame.where(verdict(F.col(once), model)[2]).select(*docs.columns)


def run_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document in ``documents``."""
    return judge_documents(table(spark, tables_dir, "documents"))
