"""The corpus pipeline on a small made-up corpus, and every stage on odd and empty tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp
from mercato.sources.tables import table_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, topic string"
WORDS = ["sun", "moon", "river", "stone", "cloud", "tree", "road", "bird", "wind", "lake", "hill", "snow", "rain", "leaf"]


def corpus():
    """200 plain texts, 40 with a made-up insult, 20 near copies, 5 with a benchmark item, and odd rows."""
    rng = random.Random(6)
    plain = [" ".join(rng.choices(WORDS, k=60)) for _ in range(200)]
    item = " ".join(rng.choices(WORDS, k=25))
    texts = {k: t for k, t in enumerate(plain)}
    texts |= {300 + k: f"{' '.join(rng.choices(WORDS, k=30))} grumblewit {' '.join(rng.choices(WORDS, k=10))} grumblewit" for k in range(40)}
    texts |= {400 + k: plain[k] for k in range(20)}
    texts |= {500 + k: f"{' '.join(rng.choices(WORDS, k=20))} {item} {' '.join(rng.choices(WORDS, k=20))}" for k in range(5)}
    texts |= {600: None, 601: "", 602: "  "}
    rows = [(k, t, "en", f"s{k % 3}" if k % 11 else None, len(t or ""), "mine") for k, t in texts.items()]
    return rows + rows[:3], item


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, (rows, item) = str(tmp_path_factory.mktemp("corpus")), corpus()
    tables = {
        "documents": (rows, DOCS),
        "labels": ([(r[0], int(300 <= r[0] < 400), 1) for r in rows], "doc_id long, toxic int, quality int"),
        "benchmark": ([(1, item), (2, None), (3, "")], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(2).write.parquet(table_path(root, name))
    return root


def test_the_whole_run(spark, folder):
    done = cp.run(spark, folder)
    kept = {r.doc_id: r for r in done.collect()}
    assert not any(300 <= k < 400 or 500 <= k < 600 for k in kept)
    assert not any(k in kept and 400 + k in kept for k in range(20))
    assert 0.5 * 203 < len(kept) == done.count()
    given = {r[0]: r[1] for r in corpus()[0]}
    assert all(r.text == given[k] and r.topic == "mine" for k, r in kept.items())
    assert {r.shard for r in kept.values()} <= set(range(cp.SHARDS))


@pytest.mark.parametrize("name,stage", cp.STAGES, ids=[n for n, _ in cp.STAGES])
def test_stages_on_an_empty_table_and_odd_rows(spark, folder, name, stage):
    docs = spark.read.parquet(table_path(folder, "documents"))
    assert stage(spark, docs.limit(0), folder).count() == 0
    odd = docs.where("doc_id >= 600 or doc_id < 3").withColumns({"_source": F.lit("a"), "probability": F.lit("b"), "score": F.lit("c")})
    found = stage(spark, odd, folder)
    assert found.columns == [*odd.columns, *(["shard"] if name == "sharding" else [])]
    assert 0 < found.count() <= odd.count()
    assert {tuple(r)[-3:] for r in found.select(*odd.columns).collect()} == {("a", "b", "c")}
