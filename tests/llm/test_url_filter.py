"""URL parts and rules against a plain version, and trees on held-out URLs; all URLs are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mercato.llm import url_filter as uf

PAGES = "page_id long, url string"


def plain(url):
    """(host, path, rule, verdict) by string operations."""
    host = path = ""
    if url is not None and "://" in url:
        rest = url[url.index("://") + 3 :]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for verdict, rule in uf.RULES:
        own, start = rule.split("/", 1)
        if f".{host}".endswith(f".{own}") and path.startswith(f"/{start}"):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_parts_and_rules(spark):
    rng = random.Random(2)
    parts = ["http://", "://", "www.", "Example.com", "example.com", "xexample.com", "a.net", "NET", ".com", "/en/", "/es/", "/", "?", "#", "é", "\n", "É"]
    urls = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 6))) for _ in range(3000)] + [None]
    df = spark.createDataFrame(list(enumerate(urls)), PAGES)
    df = df.select("page_id", uf.host_of(F.col("url")).alias("h"), uf.path_of(F.col("url")).alias("p"))
    rows = df.withColumn("r", uf.deciding_rule(F.col("h"), F.col("p"))).select("page_id", "h", "p", "r.rule", "r.verdict").collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {k: plain(u) for k, u in enumerate(urls)}


@pytest.mark.parametrize("text", ["", "aaaa", "http://a.b/c?d=1&e=2", "éü漢", "a.*b[c]"])
def test_entropy(spark, text):
    counted = Counter(c if c.isascii() else "\x7f" for c in text)
    wanted = -sum(n / len(text) * math.log2(n / len(text)) for n in counted.values())
    df = spark.createDataFrame([(1, text)], PAGES)
    assert df.select(uf._entropy(F.col("url"))).first()[0] == pytest.approx(wanted)


def made_up_urls(count, seed):
    """Blocked URLs are long and full of digits and parameters; a tenth of the labels are wrong."""
    rng = random.Random(seed)
    for k in range(count):
        bad = rng.random() < 0.4
        words = "/".join(rng.choice(["news", "shop", "art", "blog"]) for _ in range(rng.randint(1, 4)))
        query = "?" + "&".join(f"s{rng.randint(0, 99)}={rng.randint(0, 10**9)}" for _ in range(rng.randint(2, 5))) if bad else ""
        yield k, f"https://h{rng.randint(0, 30)}.example.org/{words}{query}", bad, bad != (rng.random() < 0.1)


def test_trees_tell_held_out_urls_apart_whatever_the_row_order(spark):
    def looked(seed, parts):
        df = spark.createDataFrame(list(made_up_urls(1500, seed)), f"{PAGES}, truth boolean, blocked boolean")
        df = df.repartition(parts).withColumns({"host": uf.host_of(F.col("url")), "path": uf.path_of(F.col("url"))})
        return uf.with_looks(df, "url", "host", "path").withColumn("weight", F.lit(1.0))

    scores = []
    for parts in (1, 5):
        scored = uf.train(looked(1, parts)).score(looked(2, 1)).select("page_id", "truth", "block_score").collect()
        assert sum((r.block_score >= 0.5) == r.truth for r in scored) > 0.95 * len(scored)
        scores.append({r.page_id: r.block_score for r in scored})
    assert scores[0] == pytest.approx(scores[1])


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "no scheme"), (4, "http://a.com/x"), (4, "http://a.com/x"), (None, "http://a.net/es/1"),
            (5, "http://b.org/" + "é1/" * 20000)]
    df = spark.createDataFrame(rows, PAGES).withColumns({"host": F.lit("x"), "label": F.lit(1), "_rule": F.lit(2)})
    got = uf.judge_urls(df).collect()
    assert Counter((r.page_id, r.host, r.path, r.rule) for r in got) == Counter((k, *plain(u)[:3]) for k, u in rows)
    assert all(r.verdict in ("allow", "block") for r in got)
    assert uf.judge_urls(df.limit(0)).collect() == []
    assert [r.verdict for r in uf.judge_urls(spark.createDataFrame([(1, "http://a.org/")], PAGES)).collect()] == ["allow"]
