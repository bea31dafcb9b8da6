"""URL rules, and verdicts on made-up hosts that the filter never saw."""

from __future__ import annotations

import random

import pytest

from orderflow.llm import urls

PAGES = "page_id long, url string, host int, score string"


def judged(spark, addresses, model=None, rules=urls.RULES):
    pages = spark.createDataFrame([(i, u, 0, "") for i, u in enumerate(addresses)], PAGES)
    found = urls.judge_urls(pages, model or urls.UrlModel(None, []), rules)
    return sorted(found.collect(), key=lambda r: r.page_id)


def test_longest_rule_decides(spark):
    expected = [
        ("http://a.example.net/de/1", "net/", "block"), ("HTTP://WWW.Example.NET/en/1?x=/de/", "example.net/en/", "allow"),
        ("https://example.com/de/", "example.com/de/", "block"), ("https://notexample.com/de/", None, "allow"),
        ("http://x.org/fr/a#b", "org/fr/", "allow"), ("http://x.org/de/", None, "allow"), ("http://a.net", None, "allow"),
        ("http://a.net?q=/", None, "allow"), ("a.net/en/", None, "allow"), ("", None, "allow"), (None, None, "allow"),
    ]
    rows = judged(spark, [u for u, _, _ in expected])
    assert [(r.url, r.rule, r.verdict) for r in rows] == expected


def test_host_and_path(spark):
    addresses = ["x://Ä.EXAMPLE.com:80/P/q?r#s", "http://h#/no", "http://h/a\nb?c", "http://a://b/c", "http://", "h.com/a"]
    assert [(r.host, r.path) for r in judged(spark, addresses)] == [
        ("Ä.example.com:80", "/P/q"), ("h", ""), ("h", "/a\nb"), ("a:", "//b/c"), ("", ""), ("", ""),
    ]


@pytest.fixture(scope="module")
def addresses():
    """(made-up URL, unwanted): unwanted hosts are long and hyphenated, with digits and many parameters."""
    rng = random.Random(5)
    word = lambda n: "".join(rng.choices("aeioubdklmnrst", k=n))

    def make(unwanted):
        if unwanted:
            host = f"{word(5)}-{word(4)}-{rng.randint(10, 9999)}.{rng.choice(['example.com', 'example.org'])}"
            return f"http://{host}/{word(3)}?{'&'.join(f'{word(2)}={rng.randint(0, 99999)}' for _ in range(4))}"
        return f"https://{word(7)}.{rng.choice(['example.com', 'example.org'])}/{word(4)}/{word(6)}"

    return [(make(i % 5 == 0), int(i % 5 == 0)) for i in range(1200)]


def test_unseen_hosts(spark, addresses):
    seen = addresses[:800] + addresses[:1] * 300 + [(None, 1), ("http://x.example.com/", None)]
    model = urls.train(spark.createDataFrame(seen, "url string, unwanted int"))
    rows = judged(spark, [u for u, _ in addresses[800:]] + ["http://" + "a" * 100_000, None], model, ())
    right = sum((r.verdict == "block") == bool(y) for r, (_, y) in zip(rows, addresses[800:], strict=False))
    assert right >= 0.97 * 400
    assert all(0 <= r.score <= 1 for r in rows) and rows[-1].verdict == "allow"


def test_sample_is_bounded_and_weighed(spark, addresses):
    labelled = spark.createDataFrame(addresses, "url string, unwanted int")
    sample = urls.labelled_sample(labelled.unionByName(labelled), per_label=100).collect()
    for label, total in ((0, 960), (1, 240)):
        picked = [r.weight for r in sample if r.unwanted == label]
        assert 60 < len(picked) < 150 and abs(sum(picked) / total - 1) < 0.4


def test_words_label_hosts(spark):
    rows = spark.createDataFrame([("http://big-casino.x/",), ("http://casinos.x/",), ("http://x/casino",), (None,)], "url string")
    assert [r.unwanted for r in urls.label_by_words(rows).collect()] == [1, 0, 0]


def test_without_labels(spark):
    model = urls.train(spark.createDataFrame([], "url string, unwanted int"))
    assert [r.verdict for r in judged(spark, ["http://a.com/", "http://a.net/"], model)] == ["allow", "block"]
    assert judged(spark, []) == []
