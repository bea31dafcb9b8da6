"""Language, toxicity, packing, decontamination and web archives, on small made-up tables."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderflow.llm import contamination, language, packing, toxicity, warc
from orderflow.session import work_dir

LANGUAGES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "tz"]}


def invented(lang: str, seed: int, n: int = 40) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(LANGUAGES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rows = [(i, invented(lang, i), lang) for i in range(60) for lang in LANGUAGES]
    model = language.train(spark.createDataFrame([*rows, (None, None, "aa"), (3, "x", None)], "doc_id long, text string, lang string"))
    unseen = [(1, invented("aa", 999)), (2, invented("bb", 999)), (None, None), (4, "123 ..."), (5, ""), (6, "schungtzeinsch")]
    got = language.identify_languages(spark.createDataFrame(unseen, "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "und", "und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in got) and got[2].score == 0


def test_sample_has_every_language(spark):
    docs = spark.range(20_000).selectExpr("if(id % 5000 = 7, 'rare', 'common') AS lang", "concat('text ', if(id % 3 = 0, 0, id)) AS text")
    picked = {r.lang: r["count"] for r in language.sampled(docs, 100).groupBy("lang").count().collect()}
    assert picked["rare"] == 4 and 40 < picked["common"] < 160  # a third of the common texts are copies


def test_terms_are_counted_by_language(spark):
    sample = spark.createDataFrame([("aa", "ab ab\nc"), ("bb", "ab"), ("aa", ""), ("bb", " ")], "lang string, text string")
    counts = language.count_terms(sample.repartition(3), ["aa", "bb"]).collect()
    tallies = collections.Counter((r.kind, r.n0, r.n1) for r in counts)
    # Words ab and c; characters a, b, c and the edge before and after every word.
    assert {k: v for k, v in tallies.items() if k[0] < 2} == {(0, 2, 1): 1, (0, 1, 0): 1, (1, 2, 1): 2, (1, 1, 0): 1, (1, 6, 2): 1}


def test_language_without_labels(make_docs):
    model = language.train(make_docs([]))
    assert [r.lang_pred for r in language.identify_languages(make_docs(["some text"]), model).collect()] == ["und"]


def test_automaton_accepts_what_one_edit_reaches():
    automaton = toxicity.TermAutomaton(["blurg", "zap"], ["norf"])

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i, *row[1:]] if (last := row) is None else _next(last, x, b, i)
        return row[-1]

    def _next(last, x, b, i):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row

    rng = random.Random(0)
    for _ in range(3000):
        word = "".join(rng.choices("blurgzap", k=rng.randint(0, 7)))
        expected = toxicity.EXACT if word in ("blurg", "zap") else toxicity.FUZZY if distance(word, "blurg") == 1 else toxicity.NONE
        assert automaton.match(word) == expected, word
    assert automaton.match("norfish") == toxicity.EXACT


def test_toxicity_of_held_out_texts(spark, make_docs, prose):
    # "blurg" and "snakk" are insults made up for this test.
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(300):
        words = prose(i, 60).split()
        toxic = i % 3 == 0
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["blurg", "Snakk!"]))
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    model = toxicity.train(make_docs(texts), spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int"))
    got = toxicity.score_toxicity(make_docs([*texts, None, ""]), model).collect()
    assert np.mean([r.predicted == (i % 3 == 0) for i, r in enumerate(got[:300])]) > 0.97
    assert got[300].predicted == got[301].predicted == 0
    body = prose(999, 60)
    said = ["", " you blorg", ' he wrote: "you blurg".', " you smakk, blorg, smakk", " you blurg"]
    clean, misspelt, quoted, often, plain = (r.score for r in toxicity.score_toxicity(make_docs([body + x for x in said]), model).collect())
    assert clean < min(quoted, misspelt) and max(quoted, misspelt) < plain and misspelt < often


def test_quoted_terms_count_apart():
    automaton = toxicity.TermAutomaton(["blurg"], [], ["blurb"])
    rows = toxicity.features(automaton, pa.array(['they wrote "you blurg" there', "you blurg, go", "you blurgh", "a blurb"]))
    assert rows[:, 1:4].astype(bool).tolist() == [[False, False, True], [True, False, False], [False, True, False], [False] * 3]


def test_ordinary_words_are_no_misspellings(make_docs, prose):
    # "blurg" is an insult made up for this test, "blurb" an ordinary word.
    rows = [(i, f"{prose(i, 30)} {'blurg' if i % 2 else 'blurb'}") for i in range(80)]
    sample = make_docs(rows).selectExpr("text", "CAST(doc_id % 2 AS INT) AS toxic")
    words, _, ordinary = toxicity.learn_terms(sample)
    assert "blurg" in words and "blurb" in ordinary


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, packing.TOKENIZER)


def test_pieces_give_back_every_document(make_docs, prose, tokenizer_path):
    odd = [None, "", "Hi!!! don't... x", "«Ça» É÷×.", "<|endoftext|> A", "3.14, $5.", "漢字。한국", "😀😀, a.", prose(1, 4000)]
    docs = odd + [prose(i, i) for i in range(200)]
    rows = packing.pack_documents(make_docs(docs).repartition(3), tokenizer_path).collect()
    whole = Tokenizer.from_file(tokenizer_path)
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(docs):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        ids = [t for p in pieces for t in p.ids]
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    filled = []
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        filled.append(sum(p.length for p in pieces))
    assert max(filled) <= 2048 and np.mean(filled) > 0.9 * 2048


def test_reordered_benchmark_passages_are_found(spark, make_docs, prose):
    item = prose(50, 40).split()
    moved = " ".join(item[20:] + item[:20]).upper()
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (None, None)], "item_id long, text string")
    texts = [f"{prose(1, 90)} {moved}, {prose(2, 90)}", prose(3, 200), None, "", " ".join(item[:12]), "too short"]
    hits = contamination.contaminated_documents(make_docs(texts), items).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in hits] == [(0, 1, 1.0), (5, 2, 1.0)]
    assert sorted(t.length for t in hits[0].tiles) == [20, 20]
    assert {r.doc_id for r in contamination.drop_contaminated(make_docs(texts), items).collect()} == {1, 2, 3, 4}


def test_contamination_equals_tiling_every_pair(prose):
    """Texts and items put together from the same few phrases, so that most share some."""
    rng = random.Random(6)
    phrases = [prose(500 + i, rng.randint(2, 12)) for i in range(14)]
    made = lambda most: " ".join(rng.choices(phrases, k=rng.randint(0, most)))
    items, docs = pa.array([made(5) for _ in range(120)] + [None]), pa.array([made(9) for _ in range(150)] + [None])
    index = contamination.SeedIndex.build(list(range(len(items))), items)
    expected = {}
    words, keys = contamination.normal_words(docs)
    for i in range(len(items)):
        item = index.keys[index.first[i] : index.first[i + 1]]
        for d in range(len(docs)):
            doc = keys[words.first[d] : words.first[d + 1]]
            covered = sum(t[2] for t in contamination.tile(doc, item)) if min(len(doc), len(item)) >= 5 else 0
            if len(item) < 5:
                covered = len(item) if len(item) and doc.tolist() == item.tolist() else 0
            if covered and covered >= (len(item) if len(item) < 8 else len(item) / 2):
                expected[d, i] = covered / len(item)
    found = {(h[0], h[1]): h[2] for h in contamination.find_in_batch(index, docs)}
    assert found == expected and len(found) > 300
    assert {h[0] for h in contamination.find_in_batch(index, docs, once=True)} == {d for d, _ in found}


def test_common_phrases_pair_no_documents(prose):
    asked = "Which of the following statements is true"
    items = pa.array([f"{asked}: {prose(9000 + i, 25)}" for i in range(3000)])
    docs = pa.array([f"{prose(i, 60)} {asked} {prose(4000 + i, 60)}" for i in range(1000)] + [items[7].as_py()])
    index = contamination.SeedIndex.build(list(range(3000)), items)
    tracemalloc.start()
    found = [h[:2] for h in contamination.find_in_batch(index, docs)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(1000, 7)] and peak < 200 << 20


def test_tiles_never_overlap():
    rng = random.Random(4)
    for _ in range(200):
        doc, item = (np.array(rng.choices(range(1, 4), k=rng.randint(5, 40)), np.uint64) for _ in range(2))
        marked_doc, marked_item = set(), set()
        for i, j, n in contamination.tile(doc, item):
            assert n >= contamination.MIN_TILE and (doc[i : i + n] == item[j : j + n]).all()
            assert not marked_doc & set(range(i, i + n)) and not marked_item & set(range(j, j + n))
            marked_doc |= set(range(i, i + n))
            marked_item |= set(range(j, j + n))


def test_archives_round_trip(spark):
    pages = [(5, "http://a/ b\n", "same"), (2, "u", "same"), (7, None, None), (8, "v", ""), (9, "w", "é\r\n\r\nx" * 900), (2, "u", "same"), (None, "n", "alone")]
    folder = os.path.join(work_dir(spark, "test"), "warc")
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = collections.Counter(tuple(r) for r in warc.read_records(index, folder).collect())
    first = {"same": 2, "": 7, pages[4][2]: 9, "alone": None}
    expected = collections.Counter()
    for page, url, html in pages:
        data, lead = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = ("response", None) if page == lead else ("revisit", lead)
        expected[page, url, *kind, len(data), digest] += 1
    assert got == expected
    row = index.where("page_id = 9").first()
    path = os.path.join(folder.removeprefix("file:"), row.file)
    with open(path, "rb") as fh:
        fh.seek(row.offset)
        record = zlib.decompress(fh.read(row.length), wbits=31)
    assert warc.parse_record(record)[2].decode() == pages[4][2]


def test_copies_of_one_page_are_spread(spark):
    """Half of all pages are equal; their join must be split, since it can't be broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    html = F.when(F.col("id") % 2 == 0, F.repeat(F.lit("same "), 300)).otherwise(F.repeat(F.sha2(F.col("id").cast("string"), 256), F.lit(20)))
    pages = spark.range(0, 8000, 1, 8).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), html.alias("html"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        linked = warc.linked_pages(pages)
        assert sum(r.first == 0 for r in linked.select("first", "html").collect()) == 3999
        linked.collect()
        assert "skew=true" in linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
