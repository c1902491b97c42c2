"""Scoring texts with a Katz backoff model, beside a plain word-frequency score.

The model predicts a text letter by letter (UTF-8 bytes), each from the five
before it, so it has a probability for words that it never saw.  Counts of up
to five times are discounted by Good-Turing; the mass freed in each context
goes to the letters not seen there, in proportion to their probability in the
next shorter context, with weights that make every context sum to one.

Counts live in a table keyed by n-gram and spread over the cluster.  An n-gram
backs off to n-grams with the same nearest letters, so the table is split by
the last three letters of the context: a part then holds all it needs for the
longer contexts, and the short ones fit a small table that every task gets.
Texts are dealt into buckets; a bucket looks up each of its distinct words and
n-grams once, and its texts add up what was found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import new_run_dir
from mercato.sources.tables import table_path

ORDER = 6
SHORT = 3  # n-grams of up to this length, at most 256**3, are held by every task
MAX_DISCOUNTED = 5
START, END = b"\xfe" * (ORDER - 1), b"\xff"  # neither occurs in UTF-8
SYMBOLS = 256
CHUNK_KEYS = 3_000_000
BUCKET_BYTES = 24_000_000
PART_GRAMS = 1_000_000


def word_keys(text: str | None) -> np.ndarray:
    """A negative key for each word of a text (A-Z lower-cased), and one for its end."""
    words = [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64) | np.int64(-(2**63))


def gram_keys(text: str | None) -> Iterator[np.ndarray]:
    """The n-gram that ends at each letter of a text, its bytes as one number, with blanks made single spaces.

    Comes in pieces, so that a very long text takes no more memory than others.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    letters = np.frombuffer(START + b" ".join(words) + END, dtype=np.uint8)
    for start in range(0, len(letters) - ORDER + 1, CHUNK_KEYS):
        piece = letters[start : start + CHUNK_KEYS + ORDER - 1].astype(np.int64)
        grams = piece[: len(piece) - ORDER + 1].copy()
        for k in range(1, ORDER):
            grams <<= 8
            grams |= piece[k : k + len(grams)]
        yield grams


def last_letters(gram, length: int):
    """The last ``length`` letters of n-grams, as an array or a column."""
    mask = 2 ** (8 * length) - 1
    return gram.bitwiseAND(F.lit(mask)) if isinstance(gram, Column) else gram & mask


def _add_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of all parts, with their counts added up."""
    keys, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    return keys[first], np.add.reduceat(counts, first)


def _chunks(texts: Iterable[str]) -> Iterator[np.ndarray]:
    """All keys of some texts, in arrays of about ``CHUNK_KEYS``."""
    waiting, size = [], 0
    for text in texts:
        for keys in chain([word_keys(text)], gram_keys(text)):
            waiting.append(keys)
            size += len(keys)
            if size >= CHUNK_KEYS:
                yield np.concatenate(waiting)
                waiting, size = [], 0
    if waiting:
        yield np.concatenate(waiting)


def _count_keys(texts: pd.DataFrame) -> pd.DataFrame:
    """Distinct keys of a bucket of texts, and how often its training texts have them."""
    found = (np.empty(0, np.int64), np.empty(0, np.int64))
    for held_out, rows in texts.groupby("held_out"):
        for chunk in _chunks(rows["text"]):
            keys, counts = np.unique(chunk, return_counts=True)
            found = _add_counts([found, (keys, counts * (not held_out))])
    return pd.DataFrame({"bucket": texts["bucket"].iloc[0], "key": found[0], "n": found[1]})


def discounts(found: dict[int, int], top: int = MAX_DISCOUNTED) -> list[float]:
    """Good-Turing factors for counts 1 to ``top``; ``found`` tells how many n-grams have each count.

    Where the counts are too few or too uneven to give a factor between 0 and
    1 for every count, all counts give up half of one occurrence instead.
    """
    sizes = [found.get(r, 0) for r in range(1, top + 2)]
    if all(sizes):
        cut = (top + 1) * sizes[top] / sizes[0]
        factors = [((r + 1) * sizes[r] / sizes[r - 1] / r - cut) / (1 - cut) if cut < 1 else 0 for r in range(1, top + 1)]
        if all(0 < f < 1 for f in factors):
            return factors
    return [(r - 0.5) / r for r in range(1, top + 1)]


def discounts_by_order(grams: DataFrame) -> dict[int, list[float]]:
    """The factors of every order from 1 on; ``grams`` has (gram, n) of full order."""
    shorter = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), last_letters(F.col("gram"), k).alias("g")) for k in range(1, ORDER + 1)]))
    counts = grams.where("n > 0").select(shorter.alias("s"), "n").groupBy("s.k", "s.g").agg(F.sum("n").alias("n"))
    found: dict[int, dict[int, int]] = {k: {} for k in range(1, ORDER + 1)}
    for k, n, size in counts.where(F.col("n") <= MAX_DISCOUNTED + 1).groupBy("k", "n").agg(F.count("*")).collect():
        found[k][n] = size
    return {k: discounts(sizes) for k, sizes in found.items()}


def backed_off(grams: np.ndarray, n: np.ndarray, shorter: np.ndarray, factors: list[float]) -> np.ndarray:
    """Probability of the last letter of each n-gram after the others.

    ``grams`` are sorted and distinct and hold all n-grams seen in their
    contexts; ``n`` counts them, 0 for those to be scored only; ``shorter``
    has each last letter's probability in the next shorter context.  A context
    whose counts are all too high to be discounted sets one more occurrence
    aside for unseen letters.
    """
    context = np.cumsum(np.diff(grams >> 8, prepend=grams[:1] >> 8) > 0)
    kept = n * np.array([0.0, *factors, 1.0])[np.minimum(n, len(factors) + 1).astype(np.int64)]
    total, kept_total = np.bincount(context, n), np.bincount(context, kept)
    freed = np.where(total - kept_total > 1e-9, total - kept_total, 1.0)
    unseen = 1 - np.bincount(context, np.where(n > 0, shorter, 0.0))
    weight = np.where(total > 0, freed / (kept_total + freed) / np.maximum(unseen, 1e-12), 1.0)
    return np.where(n > 0, kept / (kept_total + freed)[context], weight[context] * shorter)


def letter_probabilities(
    grams: np.ndarray,
    n: np.ndarray,
    order: int,
    factors: dict[int, list[float]],
    known: tuple[int, np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """:func:`backed_off` down to order 0, where all letters are alike, or to the ``known`` (order, grams, probabilities)."""
    if known and order == known[0]:
        return known[2][np.searchsorted(known[1], grams)]
    if order == 0:
        return np.full(len(grams), 1 / SYMBOLS)
    short, place = np.unique(last_letters(grams, order - 1), return_inverse=True)
    shorter = letter_probabilities(short, np.bincount(place, n), order - 1, factors, known)
    return backed_off(grams, n, shorter[place], factors[order])


def gram_scores(grams: DataFrame) -> DataFrame:
    """(key, value) with the log10 probability of the last letter of each n-gram; ``grams`` has (gram, n)."""
    factors = discounts_by_order(grams)
    short = grams.groupBy(last_letters(F.col("gram"), SHORT).alias("gram")).agg(F.sum("n").alias("n")).toPandas()
    short = short.sort_values("gram")
    keys = short["gram"].to_numpy(np.int64)
    known = (SHORT, keys, letter_probabilities(keys, short["n"].to_numpy(np.float64), SHORT, factors))
    parts = 1 + grams.count() // PART_GRAMS

    def score(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("gram")
        rows = part["gram"].to_numpy()
        p = letter_probabilities(rows, part["n"].to_numpy(np.float64), ORDER, factors, known)
        return pd.DataFrame({"key": rows, "value": np.log10(p)})

    nearest = last_letters(F.shiftright("gram", 8), SHORT)
    return grams.groupBy(F.pmod(F.xxhash64(nearest), F.lit(parts)).alias("part")).applyInPandas(score, "key long, value double")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are the words and one end.  The model and all counts come from the
    texts that are not ``held_out``.  ``base_score`` adds up smoothed word
    frequencies, ``score`` is the model's log10 probability of the text with
    its words joined by spaces.  Null texts count as empty; repeated rows
    score alike and count each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    dealt = docs.select(
        F.col(id_col).alias("id"),
        held_out.alias("held_out"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(buckets)).alias("bucket"),
    )
    out = new_run_dir(spark, "language_model")
    keys = dealt.groupBy("bucket").applyInPandas(_count_keys, "bucket long, key long, n long")
    keys.write.parquet(f"{out}/keys")
    keys = spark.read.parquet(f"{out}/keys")
    keys.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    words, grams = counts.where("key < 0"), counts.where("key >= 0").withColumnRenamed("key", "gram")
    totals = words.agg(F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("types")).first()
    tokens, types = totals["tokens"] or 0, totals["types"] or 0
    values = words.select("key", F.col("n").cast("double").alias("value")).union(gram_scores(grams))
    wanted = keys.select("bucket", "key").join(values, "key")

    def add_up(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        known, value = pd.Index(found["key"]), found["value"].to_numpy()
        rows = []
        for text in texts["text"]:
            n = value[known.get_indexer(word_keys(text))]
            base = np.log10((n + 1) / (tokens + types + 1)).sum()
            score = sum(value[known.get_indexer(grams)].sum() for grams in gram_keys(text))
            rows.append((len(n), int((n > 0).sum()), tokens, base, score))
        out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "train_tokens", "base_score", "score"])
        return pd.concat([texts[["id", "held_out"]].reset_index(drop=True), out], axis=1)

    kind = dict(docs.dtypes)[id_col]
    scored = dealt.groupBy("bucket").cogroup(wanted.groupBy("bucket")).applyInPandas(
        add_up,
        f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    return scored.withColumnRenamed("id", id_col)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document under a model of those whose id hashes to other remainders than 2 modulo 7."""
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"), out)
