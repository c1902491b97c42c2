"""Benchmark items in documents against a brute-force tiling; all texts are made up for the tests."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from mercato.llm import decontamination

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def tiles_by_search(text, item, least=5):
    """The same tiling by comparing all runs at all places."""
    text, item, tiles = list(text), list(item), []
    for size in range(min(len(text), len(item)), least - 1, -1):
        for own in range(len(item) - size + 1):
            for at in range(len(text) - size + 1):
                run = item[own : own + size]
                if None not in run and run == text[at : at + size]:
                    text[at : at + size] = item[own : own + size] = [None] * size
                    tiles.append(size)
                    break
    return tiles


def random_words(rng, longest):
    return [rng.choice("abc") for _ in range(rng.randint(0, longest))]


def test_tiles_equal_a_search_of_all_places():
    rng = random.Random(1)
    for _ in range(400):
        text, item = random_words(rng, 60), random_words(rng, 30)
        seeded = decontamination.SeededText(" ".join(text))
        numbers = decontamination.word_numbers(" ".join(item))
        expected = tiles_by_search(text, item)
        assert decontamination.greedy_tiles(seeded.words, numbers) == expected
        assert decontamination.greedy_tiles(seeded.shared_with(numbers), numbers) == expected


@pytest.mark.parametrize("word", ["one", "one two three"])
def test_repetitive_texts_take_linear_time(word):
    taken = []
    for repeats in (20_000, 80_000):
        words = decontamination.word_numbers(f"{word} " * repeats)
        start = time.perf_counter()
        assert decontamination.greedy_tiles(words, words) == [len(words)]
        taken.append(time.perf_counter() - start)
    assert taken[1] < 10 * taken[0] + 0.5


def test_matches_equal_a_search_of_all_pairs(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(40)]
    opening = words[:7]  # many items share it
    items = [opening * (i % 2) + [rng.choice(words) for _ in range(rng.randint(3, 25))] for i in range(60)]
    docs = []
    for i in range(150):
        own = rng.choice(items)
        cut = rng.randint(0, len(own))
        parts = [own[cut:], own[:cut], [rng.choice(words) for _ in range(rng.randint(0, 9))]]
        rng.shuffle(parts)
        docs.append(sum(parts, []))
    expected = set()
    for i, text in enumerate(docs):
        for j, item in enumerate(items):
            tiles = tiles_by_search(text, item)
            if sum(tiles) / len(item) >= 0.8:
                expected.add((i, j, sum(tiles), len(tiles), max(tiles)))
    found = decontamination.find_benchmark_items(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], DOCS),
        spark.createDataFrame([(j, " ".join(t)) for j, t in enumerate(items)], ITEMS),
    ).select("doc_id", F.inline("benchmark_items"))
    rows = {(r[0], r[1], round(r[2] * len(items[r[1]])), r[3], r[4]) for r in found.collect()}
    assert rows == expected and len(expected) > 50


def test_odd_rows_clashing_columns_and_empty_tables(spark):
    item = "one two three four five six seven eight"
    rows = [(1, item), (1, item), (2, None), (3, ""), (None, item.upper()), (4, "x " * 50_000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("text_key", F.lit("own")).withColumn("item_id", F.lit(0))
    items = spark.createDataFrame([(7, item), (8, item), (None, item), (9, None), (10, "")], ITEMS).withColumn("seed", F.lit(1))
    found = decontamination.find_benchmark_items(docs, items)
    assert found.columns == [*docs.columns, "benchmark_items"]
    named = sorted((str(r["doc_id"]), r["text_key"], r["item_id"], len(r["benchmark_items"])) for r in found.collect())
    assert named == [(i, "own", 0, n) for i, n in (("1", 3), ("1", 3), ("2", 0), ("3", 0), ("4", 0), ("None", 3))]
    kept = decontamination.without_benchmark_items(docs, items)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4]
    assert decontamination.without_benchmark_items(docs, items.limit(0)).count() == len(rows)
    assert decontamination.find_benchmark_items(docs.limit(0), items).count() == 0
