"""Finding benchmark items in documents, whole or with their parts in another order, by greedy string tiling.

Documents and items first meet where they share a seed, a run of five words.
For each such pair, the longest common run of words not yet used is marked as
a tile, again and again, until none of five words is left.  Runs are found by
rolling hashes (Karp-Rabin) and compared word by word before they count.  An
item counts as contained when tiles cover most of its words, in any order.

Seeds meet in a join, so neither texts nor items pass through the driver.  An
item takes part with few seeds only: where at most ``u`` of its words may stay
uncovered, every stretch of ``u + 5`` neighbouring seeds holds one that a
contained item shares.  Each item sends the stretch that is rarest in the
benchmark, so openings that thousands of items share join nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType

from mercato.session import checkpointed
from mercato.sources.tables import table_path

SEED_WORDS = 5
MIN_COVERAGE = 0.8
WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C13)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
FILTER_BITS = 2**25  # 4 MB; a fuller filter lets more seeds through to the join, which decides
PAGE_BITS = 2**15  # bits in one bitmap of bitmap_construct_agg
BROADCAST_ROWS = 200_000
SEEDS = ArrayType(LongType())


def word_numbers(text: str | None) -> np.ndarray:
    """A 64-bit number for each word of a text, in lower case."""
    return pd.util.hash_array(np.array(WORD.findall((text or "").lower()), dtype=object), categorize=False)


class RollingHash:
    """Hashes of all runs of any length in a list of word numbers, after one pass over it."""

    def __init__(self, words: np.ndarray):
        self.sums = np.r_[np.uint64(0), np.cumsum(words * np.cumprod(np.full(len(words), BASE)), dtype=np.uint64)]
        self.back = np.cumprod(np.full(len(words), INVERSE))

    def runs(self, size: int) -> np.ndarray:
        if size > len(self.back):
            return np.zeros(0, dtype=np.uint64)
        return (self.sums[size:] - self.sums[:-size]) * self.back[: len(self.back) - size + 1]


def greedy_tiles(text: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> list[int]:
    """Lengths of the tiles that cover ``item`` with runs of ``text``, longest first.

    Among tiles of one length, the first place of the item takes the first free place of the text.
    """
    text_hash, item_hash = RollingHash(text), RollingHash(item)
    text_used, item_used, tiles = np.zeros(len(text), dtype=bool), np.zeros(len(item), dtype=bool), []

    def free_runs(rolling: RollingHash, used: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        before = np.r_[0, np.cumsum(used)]
        places = np.flatnonzero(before[size:] == before[:-size])
        return places, rolling.runs(size)[places]

    def none_shared(size: int) -> bool:
        return not np.isin(free_runs(item_hash, item_used, size)[1], free_runs(text_hash, text_used, size)[1]).any()

    longest = min(len(text), len(item))
    while (size := least - 1 + bisect_left(range(least, longest + 1), True, key=none_shared)) >= least:
        places, hashes = free_runs(text_hash, text_used, size)
        order = np.argsort(hashes, kind="stable")
        places, hashes = places[order], hashes[order]
        own_places, own_hashes = free_runs(item_hash, item_used, size)
        low, high = np.searchsorted(hashes, own_hashes), np.searchsorted(hashes, own_hashes, side="right")
        tried: dict[int, int] = {}  # places once taken stay taken, so none is tried twice
        for own, first, end in zip(own_places.tolist(), low.tolist(), high.tolist()):
            # Tiles marked in this pass have the same length, so an overlap always takes in an end of the run.
            if first == end or item_used[own] or item_used[own + size - 1]:
                continue
            for k in range(tried.get(first, first), end):
                at, tried[first] = int(places[k]), k + 1
                if text_used[at] or text_used[at + size - 1]:
                    continue
                if np.array_equal(text[at : at + size], item[own : own + size]):
                    text_used[at : at + size] = item_used[own : own + size] = True
                    tiles.append(size)
                    break
        longest = size - 1
    return tiles


class SeededText:
    """A text whose places are looked up by seed, so that an item is tiled with the parts it shares only."""

    def __init__(self, text: str | None):
        self.words = word_numbers(text)
        seeds = RollingHash(self.words).runs(SEED_WORDS)
        self.order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[self.order]

    def shared_with(self, item: np.ndarray) -> np.ndarray:
        """The words of all seeds shared with ``item`` in the order of the text, with a 0 at each gap."""
        wanted = np.unique(RollingHash(item).runs(SEED_WORDS))
        low, high = np.searchsorted(self.seeds, wanted), np.searchsorted(self.seeds, wanted, side="right")
        places = [self.order[a:b] for a, b in zip(low.tolist(), high.tolist()) if b > a]
        if not places:
            return self.words[:0]
        covered = np.unique(np.concatenate(places)[:, None] + np.arange(SEED_WORDS))
        return np.insert(self.words[covered], np.flatnonzero(np.diff(covered) > 1) + 1, 0)


@pandas_udf(SEEDS)
def _seeds(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: RollingHash(word_numbers(t)).runs(SEED_WORDS).view(np.int64))


def _rarest_stretch(min_coverage: float):
    @pandas_udf(SEEDS)
    def rarest(seeds: pd.Series, uses: pd.Series) -> pd.Series:
        chosen = []
        for own, used in zip(seeds, uses):
            uncovered = int((1 - min_coverage) * (len(own) + SEED_WORDS - 1) + 1e-6)
            size = min(uncovered + SEED_WORDS, len(own))
            sums = np.r_[0, np.cumsum(used)]
            start = int(np.argmin(sums[size:] - sums[:-size]))
            chosen.append(np.unique(own[start : start + size]))
        return pd.Series(chosen, dtype=object)

    return rarest


def item_seeds(items: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(item_key, seed) for ``items`` (item_key, text): any text that contains an item shares one of its seeds."""
    places = checkpointed(items.select("item_key", F.posexplode(_seeds("text")).alias("place", "seed")))
    uses = places.groupBy("seed").agg(F.count("*").alias("uses"))
    by_item = places.join(uses, "seed").groupBy("item_key").agg(
        F.array_sort(F.collect_list(F.struct("place", "seed", "uses"))).alias("all")
    )
    return by_item.select("item_key", F.explode(_rarest_stretch(min_coverage)("all.seed", "all.uses")).alias("seed"))


def _known_seeds(seeds: DataFrame):
    """A function that gives the distinct seeds of a text which may be among ``seeds``.

    It asks a bit table of fixed size, so what each task holds doesn't grow with the benchmark.
    """
    bit = F.pmod("seed", F.lit(FILTER_BITS))
    pages = seeds.groupBy(F.floor(bit / PAGE_BITS).alias("page")).agg(
        F.bitmap_construct_agg(F.pmod(bit, F.lit(PAGE_BITS))).alias("bits")
    )
    table = np.zeros((FILTER_BITS // PAGE_BITS, PAGE_BITS // 8), dtype=np.uint8)
    for row in pages.collect():
        table[row["page"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    table = table.ravel()

    def known(text: str | None) -> np.ndarray:
        own = RollingHash(word_numbers(text)).runs(SEED_WORDS)
        at = own & np.uint64(FILTER_BITS - 1)
        return np.unique(own[(table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]).view(np.int64)

    return pandas_udf(lambda texts: texts.map(known), SEEDS)


def _text_key(text: Column) -> Column:
    return F.md5(text)


def _small_side(rows: DataFrame) -> DataFrame:
    """``rows``, marked for broadcast if there are few; larger ones are shuffled."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _tile_pairs(min_coverage: float):
    def tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text = None
        for batch in batches:
            found = []
            for text_key, item_key, content in batch.itertuples(index=False):
                if not item_key:  # a text comes before its items
                    text = SeededText(content)
                    continue
                item = word_numbers(content)
                tiles = greedy_tiles(text.shared_with(item), item)
                if sum(tiles) / len(item) >= min_coverage:
                    found.append((text_key, item_key, sum(tiles) / len(item), len(tiles), max(tiles)))
            yield pd.DataFrame(found, columns=["text_key", "item_key", "coverage", "tiles", "longest"])

    return tile


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """(text_key, item_id, coverage, tiles, longest) for each distinct text and the items of ``benchmark`` it contains.

    ``text_key`` is the MD5 of the text.  ``benchmark`` has item_id and text.
    Words are compared in lower case.  Items of fewer than five words, null
    and empty texts match nothing; items that repeat a text are all named.
    Equal documents are tiled once, and a text's items are read one by one.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    named = checkpointed(benchmark.select("item_id", "text", _text_key(F.col("text")).alias("item_key")))
    items = checkpointed(named.where("text IS NOT NULL").dropDuplicates(["item_key"]).select("item_key", "text"))
    seeds = checkpointed(item_seeds(items, min_coverage))
    met = texts.select(_text_key(F.col("text")).alias("text_key"), F.explode(_known_seeds(seeds)("text")).alias("seed"))
    pairs = checkpointed(met.join(_small_side(seeds), "seed").select("text_key", "item_key").distinct())
    keys = pairs.select("text_key").distinct()
    whole = (
        texts.withColumn("text_key", _text_key(F.col("text")))
        .join(_small_side(keys), "text_key", "left_semi")
        .dropDuplicates(["text_key"])
        .select("text_key", F.lit("").alias("item_key"), "text")
    )
    parts = whole.union(pairs.join(_small_side(items), "item_key").select("text_key", "item_key", "text"))
    tiled = (
        parts.repartition("text_key")
        .sortWithinPartitions("text_key", "item_key")
        .mapInPandas(_tile_pairs(min_coverage), "text_key string, item_key string, coverage double, tiles int, longest int")
    )
    found = tiled.join(named.drop("text"), "item_key")
    return checkpointed(found.select("text_key", "item_id", "coverage", "tiles", "longest"))


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    out_col: str = "benchmark_items",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """``docs`` with ``out_col``: the items of ``benchmark`` that each whole text contains, by item id.

    See :func:`benchmark_matches`.  Texts without items get an empty array.
    An existing ``out_col`` is replaced; all other columns and rows stay.
    """
    matches = benchmark_matches(docs, benchmark, text_col, min_coverage)
    items = F.array_sort(F.collect_list(F.struct("item_id", "coverage", "tiles", "longest")))
    found = _small_side(checkpointed(matches.groupBy("text_key").agg(items.alias("items"))))
    kept = docs.drop(out_col)
    joined = kept.join(found, _text_key(kept[text_col]) == found["text_key"], "left")
    return joined.select(kept["*"], F.coalesce(found["items"], F.array()).alias(out_col))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item.

    Null and empty texts contain none and stay; repeated rows stay or go together.
    """
    keys = _small_side(benchmark_matches(docs, benchmark, text_col).select("text_key").distinct())
    return docs.join(keys, _text_key(docs[text_col]) == keys["text_key"], "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row for each document and benchmark item it contains, with the share of the item that was found."""
    docs, benchmark = (spark.read.parquet(table_path(root, name)) for name in ("documents", "benchmark"))
    matches = _small_side(benchmark_matches(docs, benchmark))
    keyed = docs.select("doc_id", _text_key(F.col("text")).alias("text_key"))
    return keyed.join(matches, "text_key").select("doc_id", "item_id", "coverage", "tiles", "longest")
