"""Conversation repair against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from orderflow.llm import conversations

ROWS = "conv_id long, turn long, role string, text string, cost string, audit string"
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """(cost, edits, repaired lines) by search in order of cost, then of the edits' initials."""
    seen, faults = set(), []
    for role, text in rows:
        bare = text.strip(conversations.WHITE)
        faults.append("b" if not bare else "d" if (role, text) in seen else "" if bare[-1] in ".!?" else "t")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, list(out), faults
        if (at, last) in done:
            continue
        done.add((at, last))
        due = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, edits + "I", at, due, (*out, f"{NAMES[due]}:")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last, out))
            if faults[at] not in ("b", "d"):
                cost += 5 * (faults[at] == "t")
                if role[:1] == due or (not last and role[:1] == "s"):
                    heapq.heappush(heap, (cost, edits + "K", at + 1, role[:1], (*out, f"{role}:{text}")))
                heapq.heappush(heap, (cost + 1, edits + "R", at + 1, due, (*out, f"{NAMES[due]}:{text}")))


@pytest.fixture(scope="module")
def made_up():
    """Turns with every fault, of lengths from one to fifty."""
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "And then", "", " \n", "Fine. ", "é."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "User"]
    talk = {c: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.choice((1, 2, 3, 6, 50)))] for c in range(150)}
    return talk | {c + 1000: talk[c] for c in range(40)}  # equal conversations


def test_repairs_are_the_cheapest(spark, made_up):
    rows = [(c, turn, *row, "x", "y") for c, talk in made_up.items() for turn, row in enumerate(talk)]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: r for r in conversations.repair_report(spark.createDataFrame(rows, ROWS)).collect()}
    assert got.keys() == made_up.keys()
    for conv, talk in made_up.items():
        cost, edits, lines, faults = cheapest(talk)
        row = got[conv]
        assert (row.cost, row.audit) == (cost, edits)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in "bdt"]


def test_repaired_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 5, "assistant", "cut of"), (2, 0, "assistant", "")]
    report, repaired = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [tuple(r) for r in repaired.orderBy("position").collect()] == [
        (1, 0, 0, "user", "Hi."), (1, 1, 1, "assistant", "Hello."),
    ]
    first, second = report.orderBy("conv_id").collect()
    assert (first.gaps, first.illegal, first.cost, first.audit) == (3, 1, 3, "KRD")
    assert (second.gaps, second.blank, second.cost, second.audit) == (0, 1, 2, "D")


def test_nulls_and_ties(spark):
    rows = [
        (1, None, None, "Odd."), (1, 4, "assistant", "b."), (1, 4, "assistant", "a."), (1, 4, "assistant", "a."),
        (None, None, "user", None), (None, 3, "assistant", "Yes."), (None, None, "user", "No."),
    ]
    report = {r.conv_id: r for r in conversations.repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (report[1].gaps, report[1].duplicate, report[1].audit) == (0, 1, "DRDK")
    lines = b"user:a.\nassistant:b."
    assert report[1].repaired_sha256 == hashlib.sha256(lines).hexdigest()
    assert (report[None].blank, report[None].audit) == (1, "DKK")


def test_empty_table(spark):
    assert conversations.repair_report(spark.createDataFrame([], ROWS)).collect() == []


def test_endings_are_built_once():
    automaton = conversations.EndingAutomaton()
    assert automaton.read("auau") == (0, "KKKK")
    kept = automaton.nodes[3]
    assert automaton.read("auas") == (1, "RKKK")
    assert automaton.nodes[3] is kept


def test_long_conversation(spark):
    rows = spark.range(30_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    row = conversations.repair_report(rows).first()
    assert (row.cost, row.audit) == (0, "K" * 30_000)
