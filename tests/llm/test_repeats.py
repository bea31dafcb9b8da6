"""Repeated passages, strings, lines and near duplicates against brute force, on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from orderflow.llm import blocks, lines, simhash, substrings, suffixes, texts
from orderflow.llm.components import connected_components
from orderflow.llm.frames import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd_texts(prose):
    base = [prose(i, 120) for i in range(12)]
    shared = " ".join(base[0].split()[20:70])
    return [
        *base, base[1], base[1], f"{base[2]} {shared}", f"{shared}\n{base[3]}", None, "", " \n", "one", "é" * 60,
        "é" * 60 + "x", "same word " * 60, base[4].replace(" ", "\t"), base[5][:49], base[5][:50], prose(99, 9000),
    ]


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_passages(make_docs, odd_texts):
    words = [WORD.findall(t or "") for t in odd_texts]
    seen = collections.Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    rows = {r.doc_id: r for r in substrings.remove_repeated_passages(make_docs(odd_texts)).collect()}
    for doc, own in enumerate(words):
        gone = {i + k for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for k in range(35)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (rows[doc].n_words, rows[doc].n_removed, rows[doc].kept_text) == (len(own), len(gone), kept)
        assert rows[doc].kept_sha256 == sha(kept.encode())


def test_cover_reaches_every_shift():
    assert {(a - b) % substrings.PERIOD for a in substrings.COVER for b in substrings.COVER} == set(range(21))


def test_earlier_strings(make_docs, odd_texts):
    # Two rows share an id, and one has none; neither takes from its equals.
    rows = [*enumerate(odd_texts), (3, odd_texts[3]), (None, odd_texts[6]), (None, odd_texts[6])]
    first: dict[bytes, float] = {}
    place = lambda doc: float("inf") if doc is None else doc
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(place(doc), first.get(data[i : i + 50], float("inf")))
    expected = collections.Counter()
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < place(doc):
                gone[i : i + 50] = True
        spans = int(np.count_nonzero(gone & ~np.append(False, gone)[: len(gone)]))
        expected[doc, len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()] += 1
    found = suffixes.remove_earlier_strings(make_docs(rows)).collect()
    assert collections.Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(a: str, b: str, most: int = 8) -> bool:
    return a == b or distance(a, b) <= min(len(a) // 20, len(b) // 20, most)


def edited(rng: random.Random, line: str, edits: int) -> str:
    """``line`` after so many random insertions, deletions and replacements."""
    for _ in range(edits):
        at = rng.randrange(len(line))
        line = line[:at] + rng.choice(["", "Z", "Z" + line[at]]) + line[at + 1 :]
    return line


def test_repeated_lines(make_docs, prose):
    rng = random.Random(5)
    base = [prose(200 + i, 3 + 4 * i) for i in range(12)]
    changed = [edited(rng, x, max(1, min(len(x) // 20, 8) + rng.randint(-1, 1))) for x in base]
    docs = ["\n".join(rng.choices([*base, *changed, "ab", "ac", "", " "], k=rng.randint(1, 9))) for _ in range(40)]
    docs += [docs[0], "", None]
    kept_lines: set[str] = set()
    rows = {r.doc_id: r.text for r in lines.drop_repeated_lines(make_docs(docs)).collect()}
    for doc, text in enumerate(docs):
        kept = []
        for line in (text or "").split("\n"):
            kept += [line] if not line.strip() or not any(near(line, k) for k in kept_lines) else []
            kept_lines |= {line} if line.strip() else set()
        assert rows[doc] == (None if text is None else "\n".join(kept)), doc


def test_near_lines_of_every_length_are_found(make_docs, prose):
    rng = random.Random(8)
    base = [prose(1000 + n, 200)[:n].strip().ljust(n, "x") for n in range(20, 400, 3)]
    changed = [edited(rng, x, min(len(x) // 20, 8)) for x in base]
    rows = {r.doc_id: r.text for r in lines.drop_repeated_lines(make_docs(base + changed)).collect()}
    for i, (old, new) in enumerate(zip(base, changed)):
        assert (rows[i], rows[len(base) + i]) == (old, "" if near(old, new) else new)


def test_fewer_edits_can_be_asked(make_docs, prose):
    line = prose(7, 15)
    changed = line[:5] + line[6:30] + "QQ"[:1] + line[30:]
    docs = make_docs([line, changed])
    for edits, second in ((8, ""), (2, ""), (1, changed)):
        assert [r.text for r in lines.drop_repeated_lines(docs, edits=edits).orderBy("doc_id").collect()] == [line, second]


def test_a_text_of_very_many_lines(make_docs):
    text = "\n".join(["short line", *[str(i % 50_000) for i in range(100_000)]])
    got = lines.drop_repeated_lines(make_docs([text, "short line\nnew"])).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["\n".join(["short line", *map(str, range(50_000))]), "new"]


def test_large_groups_of_near_copies(make_docs, prose):
    """Some copies match only a later one than the first, some none."""
    rng = random.Random(2)
    base = prose(77, 14)[:95]  # up to 4 edits
    copies = [edited(rng, base, rng.choice((0, 1, 2, 2, 3, 4, 6))) for _ in range(250)]
    rows = {r.doc_id: r.text for r in lines.drop_repeated_lines(make_docs(copies)).collect()}
    for i, line in enumerate(copies):
        assert rows[i] == ("" if any(near(line, other) for other in copies[:i]) else line)


def test_lines_with_other_letters_are_not_compared(make_docs, prose, monkeypatch):
    """Copies that differ in a few whole words share most segments, but no two of them match."""
    rng = random.Random(4)
    words = prose(31, 70).split()
    copies = []
    for _ in range(150):
        changed = list(words)
        for at in rng.sample(range(len(words)), 3):
            changed[at] = "".join(rng.choices("bcdfghklmnprstuvwy", k=16))
        copies.append(" ".join(changed))
    compared = {}

    def counted(df, name):
        kept = stored(df, name)
        compared[name] = kept.count()
        return kept

    monkeypatch.setattr(lines, "stored", counted)
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(make_docs(copies)).collect()} == dict(enumerate(copies))
    assert compared["line-rest"] < 150 * 149 / 2 / 20


def plain_fingerprint(text: str | None) -> int:
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(words)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_texts):
    column = pa.array(odd_texts, pa.string())
    assert simhash.fingerprints(column).tolist() == [plain_fingerprint(t) for t in odd_texts]


def test_masks_cover_every_choice_of_bits():
    masks, rng = simhash.covering_masks(4), random.Random(1)
    for _ in range(3000):
        differing = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not mask & differing for mask in masks)


def test_groups_equal_a_full_search(spark):
    rng = random.Random(3)
    prints = {0}
    for _ in range(40):
        x = rng.getrandbits(64)
        for _ in range(6):
            prints.add(x)
            for b in rng.sample(range(64), rng.randint(1, 5)):
                x ^= 1 << b
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    found = connected_components(simhash.near_links(spark.createDataFrame(signed, "fp long"))).collect()
    group = {r.node % (1 << 64): r.component for r in found}
    of = {p: p for p in prints}
    for _ in prints:
        new = {p: min(of[q] for q in prints if (p ^ q).bit_count() <= 4) for p in prints}
        if new == of:
            break
        of = new
    same = lambda a, b: group.get(a, a) == group.get(b, b)
    assert all(same(a, b) == (of[a] == of[b]) for a in prints for b in prints[::7])


def test_one_near_duplicate_stays(make_docs, prose):
    text = prose(1, 400)
    docs = make_docs([(5, text), (2, text + " end"), (9, prose(2, 400)), (None, text), (7, None)]).withColumnRenamed("lang", "_drop")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 9]


def test_near_duplicates_are_told_apart_by_row(make_docs, prose):
    repeated, clean, lone = prose(1, 400), prose(2, 400), prose(3, 400)
    docs = make_docs([(1, repeated), (1, repeated), (4, repeated + " end"), (4, clean), (None, lone), (None, lone), (None, clean)])
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, lone), (1, repeated), (4, clean)]


def test_empty_tables(make_docs):
    docs = make_docs([])
    for result in (
        substrings.remove_repeated_passages(docs), suffixes.remove_earlier_strings(docs), lines.drop_repeated_lines(docs),
        simhash.grouped(docs), simhash.drop_near_duplicates(docs),
    ):
        assert result.count() == 0


def test_windows_never_span_texts():
    words = texts.split_words(texts.text_bytes(pa.array(["a b c", None, "d", "e f g h"])))
    assert texts.fits(words.first, 3).tolist() == [0, 4, 5]


def test_blocks_hold_every_row(make_docs, prose):
    docs = make_docs([(i % 3 or None, prose(i, 50)) for i in range(30)])
    held = [blocks.unpacked(pa.scalar(bytes(r.data), pa.binary())).num_rows for r in blocks.packed(docs).collect()]
    assert sum(held) == 30
