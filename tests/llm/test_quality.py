"""Document quality: measures against a plain count, and what the votes decide."""

from __future__ import annotations

import collections
import re

from orderflow.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


TEXTS = [
    None, "", " \t\n", "one", "two words", "a b c a b c", "x x x x x", "a b a b a b a",
    "é ü ß\x0bq\x0cr\rz", "same\nsame\n\n \nsame ", "#*$%&|<> a|b", "\U0001f600 astral \U0001f600",
    "long " * 3000, " ".join(f"w{i % 97} v{i}" for i in range(5000)),
]


def test_measures_equal_a_plain_count(make_docs):
    rows = {r.doc_id: r for r in quality.judge_documents(make_docs(TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(rows[i][c] for c in quality.MEASURES) == plain_measures(text), text
        assert rows[i].base_failed == (
            rows[i].n_words < 50 or 100 * rows[i].n_repeat_words > 50 * rows[i].n_words
        )


def test_prose_is_kept_and_symbol_junk_is_not(make_docs, prose):
    junk = [" ".join(f"w{i}x{k}$$$ |" for k in range(80)) for i in range(8)]
    docs = make_docs([prose(i, 90) for i in range(60)] + junk).selectExpr("*", "1 AS _words", "2 AS _measures")
    kept = quality.keep_prose(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60))


def test_one_odd_trait_rejects_no_prose(make_docs, prose):
    bars = " ".join(w + " |" * (i % 3 == 0) for i, w in enumerate(prose(900, 120).split()))
    capitals = " ".join(w.upper() if i % 2 else w for i, w in enumerate(prose(901, 120).split()))
    odd = [prose(902, 120).replace(".", ""), capitals, bars]
    worse = [x.upper() for x in odd[:1]] + [" ".join(f"{w}$$$" for w in prose(903, 90).split())]
    docs = make_docs([prose(i, 90) for i in range(60)] + odd + worse)
    assert {r.doc_id for r in quality.keep_prose(docs).collect()} == set(range(63))


def test_rules_that_fire_at_random_are_ignored():
    # Made-up votes: rules 0 and 2 fire on junk only, rule 1 on a third of everything.
    counts = [((0, 0, 0), 600), ((0, -1, 0), 300), ((-1, 0, -1), 66), ((-1, -1, -1), 34)]
    model = quality.fit_rules(counts, 3)
    accused = [odds[0] for odds in model.log_odds]
    # Two rules that know junk reject a document; one of them can't, nor with the random one.
    assert model.prior + accused[0] + accused[2] < 0 < model.prior + accused[0]
    assert model.prior + accused[1] > 0 and accused[1] > accused[0]


def test_empty_table(make_docs):
    assert quality.judge_documents(make_docs([])).count() == 0
    assert quality.keep_prose(make_docs([])).count() == 0
