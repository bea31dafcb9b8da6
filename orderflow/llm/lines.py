"""Removal of lines that an earlier line repeats, exactly or up to a few edits.

Of equal lines only the first occurrence in the corpus stays. Near matches may
differ by one edit for every 20 characters of the shorter line, up to a maximum.
To find them, a line is cut into one segment more than the edits allowed, half of
them counted from its start and half from its end. Some segment of a near match is
then unchanged and has moved by no more characters than segments lie outside it, so
every line probes the few substrings of its own that could be such a segment. A
banded edit distance verifies the pairs found whose letter counts allow a match.

Everything is computed with DataFrame functions. Lines travel as hashes; texts are
read again for the pairs to verify only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.frames import free_name, stored, table

CHARS_PER_EDIT = 20
MAX_EDITS = 8
EARLIEST = 4  # lines of a group that all others are compared with first
LETTERS = (" etaoi", "nshrdl", "ucmfwg", "ypbvk.")  # counted to tell lines apart before their texts are compared
COUNT_BITS = 10  # for each letter
MAX_BROADCAST_LINES = 2_000_000  # hashes of 8 bytes
SOLID = r"[^ \t\x0B\f\r]"


def allowed_edits(length: Column, edits: int = MAX_EDITS) -> Column:
    """How many edits a line of this length may be away from a longer or equally long one."""
    return F.least(F.floor(length / CHARS_PER_EDIT), F.lit(edits)).cast("int")


def _level(length: Column, edits: int) -> Column:
    """The least length of the lines that are cut like one of this length."""
    longest = 2 * CHARS_PER_EDIT * edits  # longer segments, which fewer lines share
    return F.when(length >= longest, longest).otherwise(allowed_edits(length, edits) * CHARS_PER_EDIT)


def segment_keys(lines: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """(h, key, own) of all substrings that may be an unchanged segment of a line no longer than this one.

    ``own`` marks the segments of the line itself.
    """
    length = F.length("line")
    levels = F.array_distinct(F.array(_level(length, edits), _level(length - allowed_edits(length, edits), edits)))
    # With four bytes for every character, a segment is found without reading the line up to it.
    chars = F.encode("line", "UTF-32").alias("chars")
    cut = lines.select("h", length.alias("length"), chars, F.posexplode(levels).alias("lower", "level")).where("level > 0")
    parts = allowed_edits(F.col("level"), edits) + 1
    size = F.floor(F.col("level") / parts).cast("int")
    numbered = cut.select("h", "length", "chars", "lower", "level", size.alias("size"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("number"))
    # Even numbers count from the start and odd ones from the end.
    reach = F.floor(F.col("number") / 2).cast("int")
    start = F.when(F.col("number") % 2 == 0, F.col("size") * reach).otherwise(F.col("length") - F.col("size") * (reach + 1))
    placed = numbered.select(
        "h", "chars", "lower", "level", "number", (4 * F.col("size")).alias("bytes"), (4 * start + 1).alias("start"),
        F.explode(F.sequence(-reach, reach)).alias("shift"),
    )
    key = F.xxhash64("level", "number", F.substring("chars", F.col("start") + 4 * F.col("shift"), F.col("bytes")))
    # 48 bits tell segments apart well enough, as pairs are verified, and take less room in a shuffle.
    return placed.select("h", key.bitwiseAND(F.lit(-1 << 16)).alias("key"), F.expr("lower = 0 AND shift = 0").alias("own"))


def _lines(docs: DataFrame) -> DataFrame:
    """doc (hash of id and text), place in the corpus, number, line and its hash, of lines with a word."""
    body = docs.where(F.col("text").isNotNull()).select(
        F.xxhash64("doc_id", "text").alias("doc"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), "text"
    )
    each = body.select("doc", "id", F.posexplode(F.split("text", "\n")).alias("number", "line")).where(F.col("line").rlike(SOLID))
    place = F.col("id").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(11,0)") + F.col("number")
    return each.select("doc", place.alias("place"), "number", "line", F.xxhash64("line", F.length("line")).alias("h"))


def _shared_keys(keys: DataFrame) -> DataFrame:
    """Keys of different lines, at least one of which has the segment as its own.

    Most keys belong to one line only, so each sends a single number: 31 bits that stand
    for its line, and the same bits inverted above them. Combined by OR, some bit
    is set in both halves as soon as the lines differ.
    """
    half = (1 << 31) - 1
    bits = F.xxhash64("h", "key").bitwiseAND(F.lit(half))
    own = F.when(F.col("own"), F.lit(1 << 62)).otherwise(F.lit(0))
    seen = bits.bitwiseOR(F.shiftleft(bits.bitwiseXOR(F.lit(half)), 31)).bitwiseOR(own)
    found = keys.groupBy("key").agg(F.bit_or(seen).alias("seen"))
    differ = F.col("seen").bitwiseAND(F.lit(half)).bitwiseAND(F.shiftright("seen", 31)) != 0
    return found.where(differ & (F.col("seen") >= 1 << 62)).select("key")


def _letter_counts(line: str) -> list[Column]:
    """How often each letter occurs, six letters to a number.

    A count is a run of ones that moves through its bits, so two counts differ in no
    more bits than by what they differ.
    """

    def code(letter: str) -> Column:
        count = (F.length(line) - F.length(F.replace(F.col(line), F.lit(letter), F.lit("")))) % (2 * COUNT_BITS)
        powers = F.lit([2 ** min(n, COUNT_BITS) - 2 ** max(n - COUNT_BITS, 0) for n in range(2 * COUNT_BITS)])
        return F.get(powers, count).cast("long")

    return [sum((F.shiftleft(code(x), COUNT_BITS * i) for i, x in enumerate(six)), F.lit(0)).alias(f"letters{n}") for n, six in enumerate(LETTERS)]


def _near(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """h of the (h, other) that are within the edits allowed; ``other`` may be the same for very many."""
    one, two = texts.select("h", F.col("line").alias("x")), texts.select(F.col("h").alias("other"), F.col("line").alias("y"))
    within = F.levenshtein("x", "y", edits).between(F.lit(0), allowed_edits(F.least(F.length("x"), F.length("y")), edits))
    return pairs.join(one, "h").join(two, "other").where(within).select("h").distinct()


def near_earlier(docs: DataFrame, distinct: DataFrame, edits: int) -> DataFrame:
    """h of the lines that are a near match of a different line that first stands earlier.

    ``distinct`` has h and first, the place where a line first stands. Lines that share
    a key are first compared with a few of the earliest among them. In a large group of
    near copies that settles nearly all; only lines left over are compared with the rest.
    """
    lines = _lines(docs).select("h", "line")
    keys = segment_keys(lines, edits)
    shared = _small(stored(_shared_keys(keys), "line-keys"))
    probes = stored(keys.join(shared, "key", "left_semi").groupBy("h", "key").agg(F.max("own").alias("own")), "line-probes")
    # Few enough hashes go to every task, which saves shuffling all lines; more are joined.
    wanted = _small(stored(probes.select("h").distinct(), "line-hashes"))
    texts = lines.join(wanted, "h", "left_semi").dropDuplicates(["h"])
    texts = stored(texts.select("h", "line", F.length("line").alias("length"), *_letter_counts("line")), "line-texts")
    facts = texts.drop("line").join(distinct.select("h", "first"), "h")
    members = stored(probes.join(facts, "h").withColumn("part", F.pmod("h", F.lit(EARLIEST))), "line-groups")
    letters = [f"letters{n}" for n in range(len(LETTERS))]
    earliest = members.groupBy("key", "part").agg(F.min(F.struct("first", "h", "length", *letters)).alias("e"))
    as_other = [F.col("first").alias("before"), F.col("h").alias("other"), F.col("length").alias("size"), *[F.col(x).alias(f"other_{x}") for x in letters]]
    earliest = stored(earliest.select("key", "e.*").select("key", *as_other), "line-earliest")
    earlier = (F.col("before") < F.col("first")) & (F.abs(F.col("size") - F.col("length")) <= edits)
    # A replacement changes the counts of two letters by one, an insertion or deletion that of one.
    alike = sum(F.bit_count(F.col(x).bitwiseXOR(F.col(f"other_{x}"))) for x in letters) <= 2 * edits - F.abs(F.col("size") - F.col("length"))
    pairs = stored(members.join(earliest, "key").where(earlier & alike).select("h", "other").distinct(), "line-pairs")
    settled = stored(_near(pairs, texts, edits), "line-settled")
    left = members.join(settled, "h", "left_anti")
    others = members.join(earliest.select("key", F.col("other").alias("h")), ["key", "h"], "left_anti").select(
        "key", F.col("own").alias("own_too"), *as_other
    )
    # The shorter line's own segment is what the longer one probes for.
    probed = (F.col("own") & (F.col("length") <= F.col("size"))) | (F.col("own_too") & (F.col("size") <= F.col("length")))
    rest = stored(left.join(others, (left["key"] == others["key"]) & earlier & probed & alike).select("h", "other").distinct(), "line-rest")
    return settled.union(_near(rest, texts, edits))


def _small(hashes: DataFrame) -> DataFrame:
    return F.broadcast(hashes) if hashes.count() <= MAX_BROADCAST_LINES else hashes


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """doc (hash of id and text) and the sorted numbers of its lines that an earlier line repeats."""
    lines = _lines(docs)
    distinct = stored(lines.groupBy("h").agg(F.min("place").alias("first"), F.count("*").alias("n")), "lines")
    near = near_earlier(docs, distinct, edits).withColumn("near", F.lit(True))
    # Of a line with an earlier near match no copy stays, of any other the first.
    last_kept = F.when(F.col("near"), F.lit(None)).otherwise(F.col("first"))
    known = distinct.join(near, "h", "left").where("n > 1 OR near").select("h", last_kept.alias("kept"))
    repeated = lines.select("h", "doc", "place", "number").join(known, "h").where("kept IS NULL OR place > kept")
    # Repeated rows have the same lines at the same places, so each number counts once.
    return repeated.groupBy("doc").agg(F.sort_array(F.collect_set("number")).alias("numbers"))


def drop_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` with the same rows and columns, without repeated lines in ``text``.

    The earlier of two lines is that in the document with the smaller doc_id, or
    the one higher up; documents without an id come last. Lines without a word
    stay. Rows that agree in doc_id and text stay alike; a null text stays null.
    """
    return marked_lines(docs, edits)[0].select(*docs.columns)


def marked_lines(docs: DataFrame, edits: int = MAX_EDITS) -> tuple[DataFrame, str]:
    """``docs`` with its text cleaned, and the name of a column with the numbers of the lines removed."""
    doc, numbers = free_name(docs, "_doc"), free_name(docs, "_numbers")
    found = repeated_lines(docs.select(F.col("doc_id").cast("long"), "text"), edits).toDF(doc, numbers)
    keyed = docs.withColumn(doc, F.xxhash64(F.col("doc_id").cast("long"), "text"))
    joined = keyed.join(found.hint("shuffle_hash"), doc, "left")
    return joined.withColumn("text", F.when(F.col(numbers).isNull(), F.col("text")).otherwise(_without_lines("text", numbers))), numbers


def _without_lines(text: str, numbers: str) -> Column:
    """``text`` without the lines of these numbers, in time that grows with its length only."""

    def join(all_lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), numbers)
        return F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n")

    # An array of one element, so that the text is split once.
    return F.get(F.transform(F.array(F.split(text, "\n")), join), F.lit(0))


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without repeated lines, with how many lines it lost."""
    cleaned, numbers = marked_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", F.coalesce(F.size(numbers), F.lit(0)).cast("long").alias("n_removed"), "text")
