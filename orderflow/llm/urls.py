"""URL filter: listed rules first, gradient-boosted trees for everything else.

A rule names a host and the beginning of a path, such as ``example.net/en/``. It fits
the host and all its subdomains; of several that fit, the longest decides. URLs
without a rule are judged by boosted trees over how the URL is written: length, depth,
digits, entropy of the host's letters, hyphens, parameters, and how often URLs under
the same suffixes were labelled as unwanted.

The trees learn from labelled URLs. Where no labels are at hand, ``label_by_words``
labels URLs by words that hosts of unwanted sites carry. The trees never see these
words, so they also judge hosts that avoid them. Learning takes a bounded sample of
distinct URLs; the share of each label among them is weighed back to that of all URLs.

A null URL, or one without ``://``, has an empty host and path; it fits no rule and is
allowed. Rows are judged one by one, so repeated URLs get equal verdicts. If only
one label occurs, or none, every URL without a rule is allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.frames import stored, table

SAMPLE_PER_LABEL = 10_000  # distinct URLs
SUFFIX_WEIGHT = 20.0  # URLs that the overall share counts for in a suffix's share
ROUNDS, DEPTH, SEED = 20, 4, 7
BLOCK, ALLOW = "block", "allow"

# Words in hosts of gambling, pharmacy, adult, advertising and spam sites.
UNWANTED_WORDS = ["ads", "adult", "bet", "bets", "casino", "pills", "poker", "porn", "spam", "viagra", "xxx"]

RULES = [(BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/")]

WRITTEN = ["length", "host_length", "labels", "depth", "digits", "entropy", "hyphens", "parameters"]
SUFFIXES = ["last_label", "last_two_labels"]
SHARES = [f"{s}_share" for s in SUFFIXES]


def with_parts(urls: DataFrame) -> DataFrame:
    """Add host, with A-Z in lower case, and path."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract("url", parts, i), F.lit(""))
    host = F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"host": host, "path": part(2)})


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """verdict and rule of the longest rule that fits host and path; null if none does."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def label_by_words(urls: DataFrame, words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """url and unwanted: 1 if the host has one of ``words`` between characters other than letters."""
    pattern = rf"(^|[^a-z])({'|'.join(words)})([^a-z]|$)"
    return with_parts(urls.select("url")).where("host != ''").select("url", F.col("host").rlike(pattern).cast("int").alias("unwanted"))


def _measures() -> dict[str, Column]:
    url, host = F.coalesce("url", F.lit("")), F.col("host")
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    letters = F.split(F.regexp_replace(host, "[^a-z0-9.-]", "~"), "")
    size = F.greatest(F.length(host), F.lit(1))

    def part(letter: Column) -> Column:
        share = F.size(F.filter(letters, lambda other: other == letter)) / size
        return -share * F.log2(share)

    labels = F.split(host, r"\.")
    return {
        "length": F.length(url), "host_length": F.length(host), "labels": F.size(labels),
        "depth": F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit(""))),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": F.aggregate(F.transform(F.array_distinct(letters), part), F.lit(0.0), lambda a, b: a + b),
        "hyphens": F.length(host) - F.length(F.replace(host, F.lit("-"), F.lit(""))),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "[&;]"))),
        "last_label": F.substring_index(host, ".", -1), "last_two_labels": F.substring_index(host, ".", -2),
    }


def labelled_sample(labelled: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """About ``per_label`` distinct URLs of either label, picked by a hash of the URL, and what each stands for."""
    known = labelled.where("url IS NOT NULL AND unwanted IN (0, 1)")
    sizes = {r["unwanted"]: r["n"] for r in known.groupBy("unwanted").agg(F.approx_count_distinct("url").alias("n")).collect()}
    share = {label: min(1.0, per_label / max(1, n)) for label, n in sizes.items()}
    of = lambda values: F.when(F.col("unwanted") == 1, values.get(1, 0.0)).otherwise(values.get(0, 0.0))
    place = F.xxhash64("url").cast("double") / F.lit(2.0**64) + 0.5
    picked = known.where(place <= of(share)).dropDuplicates(["url"])
    return picked.select("url", "unwanted", of({label: 1 / s for label, s in share.items()}).alias("weight"))


@dataclass
class UrlModel:
    """Boosted trees, and the share of unwanted URLs under each suffix."""

    trees: GBTClassificationModel | None
    shares: list[DataFrame]
    overall: float = 0.0


def train(labelled: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> UrlModel:
    """Learn from url and unwanted (0 or 1)."""
    sample = stored(labelled_sample(labelled, per_label), "urls")
    if sample.select("unwanted").distinct().count() < 2:
        return UrlModel(None, [])
    bad, all_urls = F.sum(F.col("unwanted") * F.col("weight")), F.sum("weight")
    overall = sample.select(bad / all_urls).first()[0]
    rows, shares = with_parts(sample).withColumns(_measures()), []
    for suffix, share in zip(SUFFIXES, SHARES, strict=True):
        counted = rows.groupBy(suffix).agg(bad.alias("bad"), all_urls.alias("all"))
        # A URL's own label is left out of the share that the trees learn from.
        own = F.col("unwanted") * F.col("weight")
        rest = (F.col("bad") - own + SUFFIX_WEIGHT * overall) / (F.col("all") - F.col("weight") + SUFFIX_WEIGHT)
        rows = rows.join(counted, suffix).withColumn(share, rest).drop("bad", "all")
        smooth = (F.col("bad") + SUFFIX_WEIGHT * overall) / (F.col("all") + SUFFIX_WEIGHT)
        shares.append(counted.select(suffix, smooth.alias(share)))
    trees = GBTClassifier(
        featuresCol="measures", labelCol="unwanted", weightCol="weight", maxIter=ROUNDS, maxDepth=DEPTH, seed=SEED,
        cacheNodeIds=False,
    )
    vectors = VectorAssembler(inputCols=WRITTEN + SHARES, outputCol="measures").transform(rows)
    return UrlModel(trees.fit(vectors.select("measures", "unwanted", "weight")), shares, overall)


def judge_urls(urls: DataFrame, model: UrlModel, rules: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Rows of ``urls`` (page_id, url) with host, path, the rule that fits, the trees' score and the verdict."""
    rows = with_parts(urls.select("page_id", "url")).withColumn("found", matching_rule(rules))
    if model.trees is None:
        scored = rows.withColumn("score", F.lit(0.0))
    else:
        scored = rows.withColumns(_measures())
        for suffix, share, values in zip(SUFFIXES, SHARES, model.shares, strict=True):
            # At most as many suffixes as the sample has URLs.
            scored = scored.join(F.broadcast(values), suffix, "left").fillna(model.overall, [share])
        scored = VectorAssembler(inputCols=WRITTEN + SHARES, outputCol="measures").transform(scored)
        scored = model.trees.transform(scored)
        scored = scored.withColumn("score", F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("probability")[1]))
    verdict = F.coalesce("found.verdict", F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW))
    return scored.select("page_id", "url", "host", "path", F.col("found.rule").alias("rule"), "score", verdict.alias("verdict"))


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = table(spark, tables_dir, "pages")
    model = train(label_by_words(pages))
    return judge_urls(pages, model, RULES).select("page_id", "host", "path", "rule", "verdict", "score")
