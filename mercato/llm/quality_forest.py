"""Quality filtering: fixed rules, and an isolation forest over the rules' statistics.

Every text gets a few counts (words, symbols, repeated lines and passages).
Random trees split documents on ratios of these counts; a document that few
splits set apart is unusual.  Trees grow on small random samples, which is
what isolation forests ask for; all documents are scored.  The score above
which a document is dropped comes from all labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mercato.session import checkpointed
from mercato.sources.tables import table_path

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")
RATIOS = ("word_chars/n_words", "n_symbols/n_words", "n_repeat_words/n_words", "n_dup_lines/n_words", "n_upper/word_chars")
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Multipliers that hash a window of word numbers, one for each place.
_MIX = np.random.default_rng(8).integers(1, 2**63, REPEAT_WINDOW, dtype=np.uint64) * 2 + 1


def text_counts(text: str | None) -> tuple[int, ...]:
    """The :data:`COUNTS` of a text; all 0 for a null text.

    Words are separated by ASCII white space.  A repeated line has a word and
    equals an earlier line; a repeated word lies in a run of eight words that
    occurs twice or more in the text, its first occurrence included.
    """
    if not text:
        return (0,) * len(COUNTS)
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        sum(map(str.isupper, text)),
    )


def _repeated_words(words: list[bytes]) -> int:
    windows = len(words) - REPEAT_WINDOW + 1
    if windows < 2:
        return 0
    number: dict[bytes, int] = {}
    numbers = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.uint64) + np.uint64(1)
    hashes = sum(numbers[k : k + windows] * _MIX[k] for k in range(REPEAT_WINDOW))
    _, group, size = np.unique(hashes, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(size[group] > 1)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + REPEAT_WINDOW, -1)
    return int((np.cumsum(change[:-1]) > 0).sum())


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees as arrays: by tree and node, the feature and value that split, and path lengths below."""

    feature: np.ndarray
    value: np.ndarray
    path: np.ndarray
    sample_rows: int

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int, seed: int = 0) -> IsolationForest:
        """Tree k grows on every ``trees``-th row from the k-th on."""
        rng = np.random.default_rng(seed)
        size = max(2, -(-len(rows) // trees))
        depth = max(1, int(np.ceil(np.log2(size))))
        feature = np.zeros((trees, 2**depth - 1), dtype=np.int64)
        value = np.full((trees, 2**depth - 1), np.inf)
        path = np.zeros((trees, 2**depth))

        def grow(tree: int, node: int, level: int, own: np.ndarray) -> None:
            spread = np.flatnonzero(own.max(axis=0) > own.min(axis=0)) if len(own) > 1 else []
            if level == depth or not len(spread):
                first = (node + 1) * 2 ** (depth - level) - 2**depth
                path[tree, first : first + 2 ** (depth - level)] = level + _mean_path(len(own))
                return
            f = rng.choice(spread)
            at = rng.uniform(own[:, f].min(), own[:, f].max())
            feature[tree, node], value[tree, node] = f, at
            grow(tree, 2 * node + 1, level + 1, own[own[:, f] <= at])
            grow(tree, 2 * node + 2, level + 1, own[own[:, f] > at])

        for k in range(trees):
            grow(k, 0, 0, rows[k::trees])
        return cls(feature, value, path, size)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the higher, the more unusual the row."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value, path in zip(self.feature, self.value, self.path):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > value[node])
            total += path[node - len(feature)]
        return 2.0 ** (-total / len(self.feature) / _mean_path(self.sample_rows))


def _mean_path(n: int) -> float:
    """Mean depth at which a search in a random tree of ``n`` rows ends."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def _ratios() -> list[Column]:
    parts = [r.split("/") for r in RATIOS]
    return [(F.col(a) / F.greatest(F.col(b), F.lit(1))).alias(f"r{k}") for k, (a, b) in enumerate(parts)]


def drop_threshold(scored: DataFrame, clean_cost: float = 4.0, steps: int = 1000) -> float:
    """The score that best parts bad from good documents; those scoring as high or higher are dropped.

    It maximises the share of bad documents dropped less ``clean_cost`` times
    the share of good ones.  ``scored`` has ``score`` and ``quality`` (1 good,
    0 bad; null rows are left out).  One row per step reaches the driver.
    Without documents of both kinds nothing is dropped.
    """
    step = F.floor(F.col("score") * steps).cast("int").alias("step")
    kinds = [F.count_if(F.col("quality") == q).alias(name) for q, name in ((0, "bad"), (1, "good"))]
    counts = sorted(scored.groupBy(step).agg(*kinds).collect(), reverse=True)
    bad, good = (sum(r[k] for r in counts) for k in ("bad", "good"))
    best, threshold, bad_above, good_above = 0.0, 2.0, 0, 0
    for r in counts if bad and good else []:
        bad_above, good_above = bad_above + r["bad"], good_above + r["good"]
        gain = bad_above / bad - clean_cost * good_above / good
        if gain > best:
            best, threshold = gain, r["step"] / steps
    return threshold


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    trees: int = 100,
    tree_rows: int = 256,
) -> DataFrame:
    """Per document: id, the counts, ``base_failed``, the forest's ``score`` and ``kept``.

    A document fails the base rules with fewer than 20 words or with over 30 %
    of its words in repeated passages, and is then not kept.  ``labels`` has
    ``quality`` by id.  About ``trees * tree_rows`` documents, drawn by hash,
    grow the trees.  Null texts count as empty; repeated rows fare alike; an
    empty table gives an empty result; other columns are left out.
    """

    @pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS)

    counted = docs.select(F.col(id_col), count(F.coalesce(F.col(text_col), F.lit(""))).alias("c"))
    stats = checkpointed(
        counted.select(id_col, "c.*").withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        )
    )
    share = trees * tree_rows / max(1, stats.count())
    place = F.xxhash64(id_col, *COUNTS)
    drawn = F.pmod(place, F.lit(2**40)) < F.lit(int(min(1.0, share) * 2**40))
    # In the order of their hashes, so that the trees don't depend on how the rows are stored.
    found = sorted(tuple(r) for r in stats.where(drawn).select(place, *_ratios()).collect())
    rows = np.array([r[1:] for r in found], dtype=float).reshape(-1, len(RATIOS))
    if not len(rows):
        return stats.select("*", F.lit(0.0).alias("score"), (~F.col("base_failed")).alias("kept"))
    forest = IsolationForest.fit(rows, trees=max(1, min(trees, len(rows) // 16)))

    @pandas_udf("double")
    def unusual(*ratios: pd.Series) -> pd.Series:
        return pd.Series(forest.score(np.column_stack(ratios)))

    scored = stats.withColumn("score", unusual(*_ratios()))
    marked = scored.where("not base_failed").select(id_col, "score").join(labels.select(id_col, "quality"), id_col)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") < F.lit(drop_threshold(marked))))


def documents_by_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document the rules' counts, whether it fails them, and whether it is kept."""
    docs, labels = (spark.read.parquet(table_path(root, name)) for name in ("documents", "labels"))
    judged = judge_quality(docs, labels)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
