"""Operators against brute-force Python versions on small, odd inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderflow.operators.maintenance import (
    apply_feed, assign_ids, capture_changes, insert_missing_parents, mark_rows, number_rows,
    route_rows, update_rows, upsert,
)
from orderflow.operators.relational import in_subquery_list, relational_division, top_groups
from orderflow.operators.validation import (
    BatchRejected, check_constraints, first_violation, reject_batch, reject_groups, reject_rows,
)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_number_rows_matches_sorting_per_group(spark):
    rnd = random.Random(7)
    # One hot group holding about half the rows, many small ones, NULL group keys.
    data = [("hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", "c", None]), rnd.randrange(10**6), i)
            for i in range(3000)]
    df = spark.createDataFrame(data, "g string, v long, i long")
    got = {r["i"]: r["n"] for r in number_rows(df, ["v", "i"], ["g"], name="n", num_partitions=7).collect()}
    want = {}
    groups = {}
    for g, v, i in data:
        groups.setdefault(g, []).append((v, i))
    for members in groups.values():
        for pos, (_, i) in enumerate(sorted(members), start=1):
            want[i] = pos
    assert got == want


def test_assign_ids_continue_after_start(spark):
    df = spark.createDataFrame([(k,) for k in [30, 10, 20, 40]], "k long")
    out = assign_ids(df, ["k"], 100, name="id")
    assert rows(out, "k", "id") == [(10, 101), (20, 102), (30, 103), (40, 104)]


def test_upsert_updates_inserts_and_overwrites_nulls(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k long, v string, keep string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k long, v string")
    out = upsert(target, source, ["k"], ["v"])
    assert rows(out, "k", "v", "keep") == [(1, "a", "x"), (2, None, "y"), (3, "c", None)]


def test_update_rows_touches_only_matches(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    changes = spark.createDataFrame([(2, None), (9, "z")], "k long, v string")
    assert rows(update_rows(target, changes, ["k"], ["v"]), "k", "v") == [(1, "a"), (2, None)]


def _feed_by_loop(target, feed):
    table = dict(target)
    known = set(table)
    audit = []
    for seq, key, value in sorted(feed):
        audit.append((seq, "M" if key in known else "I"))
        known.add(key)
        table[key] = value
    return table, audit


def test_apply_feed_equals_a_loop(spark):
    rnd = random.Random(3)
    target = [(k, f"t{k}") for k in range(0, 20, 2)]
    feed = [(seq, rnd.randrange(25), rnd.choice(["p", "q", None])) for seq in range(1, 200)]
    t = spark.createDataFrame(target, "k long, v string")
    f = spark.createDataFrame(feed, "seq long, k long, v string")
    table, audit = apply_feed(t, f, "k", "seq", ["v"])
    want_table, want_audit = _feed_by_loop(target, [(s, k, v) for s, k, v in feed])
    assert dict(rows(table, "k", "v")) == want_table
    assert rows(audit, "seq", "operacion") == sorted(want_audit)


def test_relational_division_and_empty_divisor(spark):
    pairs = spark.createDataFrame([(1, 10), (1, 20), (2, 10), (3, 20), (3, 10), (3, 30)], "c long, t long")
    divisor = spark.createDataFrame([(10,), (20,), (20,)], "t long")
    assert rows(relational_division(pairs, divisor, "c", "t"), "c") == [(1,), (3,)]
    empty = spark.createDataFrame([], "t long")
    assert rows(relational_division(pairs, empty, "c", "t"), "c") == [(1,), (2,), (3,)]


def test_top_groups_breaks_ties_on_lowest_key_and_skips_nulls(spark):
    df = spark.createDataFrame([("B", 5), ("A", 5), ("C", None), ("D", 1)], "k string, m long")
    assert [r["k"] for r in top_groups(df, "k", "m", 1).collect()] == ["A"]
    assert [r["k"] for r in top_groups(df, "k", "m", 1, descending=False).collect()] == ["D"]


def test_in_subquery_list_keeps_matches_once(spark):
    df = spark.createDataFrame([("A", 1), ("B", 2), ("A", 3)], "k string, v long")
    one = spark.createDataFrame([("A",)], "k string")
    out = in_subquery_list(df, "k", one, one)
    assert rows(out, "k", "v") == [("A", 1), ("A", 3)]


def test_route_rows_null_tests_fall_through(spark):
    df = spark.createDataFrame([(1, "CA", 5), (2, None, 2000), (3, "NY", None)], "k long, s string, x long")
    out = route_rows(df, [(F.col("s") == "CA", "home"), (F.col("x") > 999, "high")], "low")
    assert rows(out, "k", "route") == [(1, "home"), (2, "high"), (3, "low")]


def test_mark_rows_is_idempotent(spark):
    df = spark.createDataFrame([(1, "A"), (2, "A"), (3, "I")], "id long, e string")
    hits = spark.createDataFrame([(2,), (2,), (3,), (99,)], "id long")
    once = mark_rows(df, hits, ["id"], "e", "I")
    twice = mark_rows(once, hits, ["id"], "e", "I")
    assert rows(once, "id", "e") == rows(twice, "id", "e") == [(1, "A"), (2, "I"), (3, "I")]


def test_capture_changes_skips_nulls_and_equal_values(spark):
    before = spark.createDataFrame([(1, 10.0), (2, 5.0), (3, None), (4, 7.0)], "k long, p double")
    after = spark.createDataFrame([(1, 11.0), (2, 5.0), (3, 1.0), (4, None), (5, 2.0)], "k long, p double")
    assert rows(capture_changes(before, after, ["k"], "p"), "k", "p_old", "p_new") == [(1, 10.0, 11.0)]


def test_insert_missing_parents_first_row_names_it(spark):
    parent = spark.createDataFrame([("HSK", "Hask", 5)], "code string, name string, lead int")
    children = spark.createDataFrame(
        [(2, "NEW", "Second"), (1, "NEW", "First"), (3, "HSK", "Other"), (4, "ODD", None)],
        "seq long, code string, name string",
    )
    out = insert_missing_parents(parent, children, "code", "seq", {"name": "name"}, {"lead": 1})
    assert rows(out, "code", "name", "lead") == [("NEW", "First", 1), ("ODD", None, 1)]


def test_constraints_and_rejection_paths(spark):
    df = spark.createDataFrame([(1, "ok"), (1, "dup"), (2, None), (3, "x" * 30)], "k long, t string")
    rules = [("null text", F.col("t").isNull()), ("text too long", F.length("t") > 20)]
    found = check_constraints(df, rules, ["k"], unique_key=["k"])
    assert rows(found, "k", "rule") == sorted(
        [(1, "duplicate key"), (1, "duplicate key"), (2, "null text"), (3, "text too long")]
    )
    good, bad = reject_rows(df, rules)
    assert good.count() + bad.count() == df.count()
    assert rows(bad, "k", "reason") == [(2, "null text"), (3, "text too long")]
    kept, failing = reject_groups(df, bad, ["k"])
    assert rows(kept, "k") == [(1,), (1,)] and rows(failing, "k") == [(2,), (3,)]
    with pytest.raises(BatchRejected):
        reject_batch(df, bad)
    assert reject_batch(good, bad.filter(F.lit(False))) is good
    assert df.select(first_violation([]).alias("r")).filter("r is not null").count() == 0


def test_correlated_lookup_zero_counts_and_null_aggregates(spark):
    from orderflow.operators.relational import correlated_lookup

    outer = spark.createDataFrame([(1,), (2,)], "c long")
    inner = spark.createDataFrame([(1, "2024-01-01"), (1, "2024-02-01")], "c long, d string")
    out = correlated_lookup(outer, inner, ["c"], [F.count(F.lit(1)).alias("n"), F.max("d").alias("last")], ["n"])
    assert rows(out, "c", "n", "last") == [(1, 2, "2024-02-01"), (2, 0, None)]


def test_except_distinct_removes_duplicates_and_matches_nulls(spark):
    from orderflow.operators.relational import except_distinct

    left = spark.createDataFrame([(1,), (1,), (2,), (None,)], "t long")
    right = spark.createDataFrame([(2,), (None,)], "t long")
    assert rows(except_distinct(left, right), "t") == [(1,)]


def test_average_per_distinct_divides_by_distinct_units(spark):
    from orderflow.operators.relational import average_per_distinct

    df = spark.createDataFrame([(1, 10.0), (1, 20.0), (2, 30.0)], "o long, amount double")
    assert df.agg(average_per_distinct("amount", "o").alias("a")).first()["a"] == 30.0


def test_decimal_narrowing_flags_overflow_only(spark):
    from decimal import Decimal

    from orderflow.functions.columns import narrow_decimal, overflows, uplift

    df = spark.createDataFrame([(Decimal("9999.99"),), (Decimal("10.05"),), (None,)], "p decimal(6,2)")
    out = df.select(
        narrow_decimal(uplift("p", "0.100"), 6, 2).alias("n"), overflows(uplift("p", "0.100"), 6, 2).alias("o")
    )
    assert [tuple(r) for r in out.collect()] == [(None, True), (Decimal("11.06"), False), (None, False)]


def test_stamps_and_messages(spark):
    import datetime as dt

    from orderflow.functions.columns import message, stamp_time, stamp_user

    at = dt.datetime(2024, 5, 1, 12, 30)
    df = spark.createDataFrame([(7,), (None,)], "k long")
    out = df.select(
        stamp_time(at).alias("t"), stamp_user("someone").alias("u"), stamp_user().alias("s"),
        message("Error en cliente ", "k").alias("m"),
    ).collect()
    assert out[0]["t"] == at and out[0]["u"] == "someone" and out[0]["s"]
    assert [r["m"] for r in out] == ["Error en cliente 7", None]
