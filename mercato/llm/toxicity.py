"""Toxic spans and document scores from a linear-chain conditional random field.

Words of a sentence form a chain of two states, neutral and toxic.  A word
speaks for the toxic state through its features (the word and its first
letters, so that inflected forms count), and neighbouring states attract each
other.  Forward-backward sums give each word's probability of being toxic.
Words over one half are offending spans; their expected number in a document,
put on the scale of the labels by logistic regression, is its score.

Labels name documents, not words.  A word of a toxic document is taken as
toxic if one of its features marks toxic documents: significantly more of them
have it than chance explains.  The tagger is fitted on a bounded sample of
labelled documents and applied to all texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mercato.sources.tables import table_path

SAMPLE_DOCS = 6_000
PREFIXES = range(3, 9)
MIN_EVIDENCE = 24.0
SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
MAX_CHAIN = 32
HEAD = min(PREFIXES)
_CACHED_WORDS = 200_000


def features(word: str) -> list[str]:
    """The lower-cased word itself and its first three to eight letters."""
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)]


def evidence(toxic: float, clean: float, toxic_docs: float, clean_docs: float) -> float:
    """Log-likelihood ratio for a feature being commoner in toxic documents; 0 if it is not."""
    seen, docs = toxic + clean, toxic_docs + clean_docs
    expected = seen * toxic_docs / docs
    if toxic <= expected or toxic < 3 * clean:
        return 0.0
    rest = clean * np.log(clean / (seen - expected)) if clean else 0.0
    return 2 * (toxic * np.log(toxic / expected) + rest)


def marginals(emission: np.ndarray, mask: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of equal padded length.

    ``emission`` (chains, places) is the log weight of the toxic state,
    ``change`` (2, 2) that of each step.  Returns the toxic probability of
    each place, and how often each step is expected over all chains.
    """
    chains, places = emission.shape
    step, local = np.exp(change), np.stack([np.ones_like(emission), np.exp(np.clip(emission, -40, 40))], axis=2)
    local /= local.sum(axis=2, keepdims=True)
    forward, backward = local.copy(), np.ones((chains, places, 2))
    for t in range(1, places):  # sums are kept at 1, so that long chains neither vanish nor overflow
        moved = (forward[:, t - 1] @ step) * local[:, t]
        forward[:, t] = moved / moved.sum(axis=1, keepdims=True)
    for t in range(places - 2, -1, -1):
        moved = (local[:, t + 1] * backward[:, t + 1]) @ step.T
        backward[:, t] = np.where(mask[:, t + 1, None], moved / moved.sum(axis=1, keepdims=True), 1.0)
    both = forward * backward
    toxic = np.where(mask, both[..., 1] / both.sum(axis=2), 0.0)
    joint = forward[:, :-1, :, None] * step * (local[:, 1:] * backward[:, 1:])[:, :, None, :]
    steps = (joint / joint.sum(axis=(2, 3), keepdims=True) * mask[:, 1:, None, None]).sum(axis=(0, 1))
    return toxic, steps


def _padded(chains: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
    places = max(map(len, chains))
    values, mask = np.zeros((len(chains), places)), np.zeros((len(chains), places), dtype=bool)
    for i, chain in enumerate(chains):
        values[i, : len(chain)] = chain
        mask[i, : len(chain)] = True
    return values, mask


@dataclass
class ToxicTagger:
    """Weights by feature, the bias of the toxic state, step weights, and the scale of document scores."""

    weights: dict[str, float]
    bias: float = -4.0
    change: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 1.0
    offset: float = 0.0
    _known: dict[str, float] = field(default_factory=dict, repr=False)
    _heads: frozenset[str] = field(init=False, repr=False)

    def __post_init__(self):
        self._heads = frozenset(f.rstrip("*")[:HEAD] for f in self.weights)

    def _weight(self, word: str) -> float:
        """Summed feature weights of a lower-cased word, 0 for a word without any."""
        if word[:HEAD] not in self._heads:
            return 0.0
        if word not in self._known:
            if len(self._known) >= _CACHED_WORDS:
                self._known.clear()
            self._known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return self._known[word]

    def spans(self, text: str | None, least: float = 0.5) -> list[tuple[int, int, float]]:
        """(start, end, probability) in code points of words that are toxic with at least this probability.

        Chains without any weighted word are left out: their probabilities
        all come from the bias and stay far below every useful ``least``.
        """
        if not text or not any(map(self._weight, WORD.findall(text.lower()))):
            return []
        chains, places = [], []
        for sentence in SENTENCE.finditer(text):
            if not any(map(self._weight, WORD.findall(sentence[0].lower()))):
                continue
            words = [m.span() for m in WORD.finditer(text, *sentence.span())]
            for at in range(0, len(words), MAX_CHAIN):
                part = words[at : at + MAX_CHAIN]
                own = [self._weight(text[a:b].lower()) for a, b in part]
                if any(own):
                    chains.append([self.bias + w for w in own])
                    places.append(part)
        found = []
        for at in range(0, len(chains), 4096):
            toxic, _ = marginals(*_padded(chains[at : at + 4096]), self.change)
            for row, column in zip(*np.nonzero(toxic >= least)):
                found.append((*places[at + row][column], float(toxic[row, column])))
        return found

    def amount(self, text: str | None) -> float:
        """Log of the expected number of toxic words, counting those that are at all likely."""
        return float(np.log(0.1 + sum(p for _, _, p in self.spans(text, 0.1))))

    def score(self, amount: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * amount + self.offset)))

    def scaled(self, sample: list[tuple[str, int]]) -> ToxicTagger:
        """Logistic regression of the labels on the amounts; without both labels, scores are the labels' mean."""
        amounts = np.array([self.amount(t) for t, _ in sample])
        labels = np.array([y for _, y in sample], dtype=float)
        design = np.column_stack([amounts, np.ones(len(amounts))])
        theta = np.zeros(2)
        for _ in range(25):
            p = 1 / (1 + np.exp(-(design @ theta)))
            bend = design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
            theta += np.linalg.solve(bend, design.T @ (labels - p) - 0.1 * theta)
        self.slope, self.offset = max(0.0, float(theta[0])), float(theta[1])
        return self


def fit_tagger(sample: Iterable[tuple[str | None, int]], rounds: int = 60, max_chains: int = 5_000) -> ToxicTagger:
    """Fit on (text, toxic) pairs, which must fit in memory.

    Training chains are the sentences, long ones in pieces, with a marking
    feature, at most ``max_chains`` of them, and as many plain ones.
    """
    sample = [(t or "", y) for t, y in sample]
    docs = np.bincount([y for _, y in sample], minlength=2)
    counts = (Counter(), Counter())
    for text, y in sample:
        words = {w.lower() for w in WORD.findall(text)}
        counts[y].update({f for w in words for f in features(w)})
    marks = {
        f: g for f, n in sorted(counts[1].items()) if (g := evidence(n, counts[0][f], docs[1], docs[0])) >= MIN_EVIDENCE
    }
    tagger = ToxicTagger(dict.fromkeys(marks, 0.0))
    if not marks:
        return tagger.scaled(sample)

    index = {f: i for i, f in enumerate(marks)}
    own_marks: dict[str, list[int]] = defaultdict(list)
    marked, plain = [], []
    for text, y in sample:
        for sentence in SENTENCE.findall(text):
            every = [w.lower() for w in WORD.findall(sentence)]
            for at in range(0, len(every), MAX_CHAIN):
                words = every[at : at + MAX_CHAIN]
                for w in words:
                    if w not in own_marks:
                        own_marks[w] = [index[f] for f in features(w) if f in index]
                target = marked if any(own_marks[w] for w in words) else plain
                if len(target) < max_chains:
                    target.append((words, y))
    chains = marked + plain[: len(marked)]
    _, mask = _padded([[0.0] * len(words) for words, _ in chains])
    rows, columns, which = (
        np.array(x, dtype=np.int64)
        for x in zip(*[(i, j, k) for i, (ws, _) in enumerate(chains) for j, w in enumerate(ws) for k in own_marks[w]])
    )
    truth = np.zeros(mask.shape)
    toxic_chain = np.array([y for _, y in chains], dtype=float)
    truth[rows, columns] = toxic_chain[rows]
    both = truth[:, :-1] + 2 * truth[:, 1:]
    seen = np.array([[((both == a + 2 * b) & mask[:, 1:]).sum() for b in (0, 1)] for a in (0, 1)], dtype=float)

    weight, bias, change = np.zeros(len(marks)), -4.0, np.zeros((2, 2))
    scale = [np.full(len(marks), 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    for _ in range(rounds):  # gradient steps on the conditional likelihood, scaled by the gradients so far
        emission = np.where(mask, bias, 0.0)
        np.add.at(emission, (rows, columns), weight[which])
        toxic, steps = marginals(emission, mask, change)
        gap = truth - toxic
        slopes = [
            np.bincount(which, gap[rows, columns], len(marks)) - 0.1 * weight,
            gap[mask].sum() - 0.1 * bias,
            seen - steps - 0.1 * change,
        ]
        scale = [s + g * g for s, g in zip(scale, slopes)]
        weight, bias, change = (
            x + 0.5 * g / np.sqrt(s) for x, g, s in zip((weight, bias, change), slopes, scale)
        )
    tagger = ToxicTagger(dict(zip(marks, weight.tolist())), float(bias), change)
    return tagger.scaled(sample)


def held_out(id_col: str, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from fitting: by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def tagger_from_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = SAMPLE_DOCS
) -> ToxicTagger:
    """Fit on about ``sample_docs`` labelled documents that are not held out, drawn by hash."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(id_col)).select(id_col, "toxic")
    share = min(1.0, sample_docs / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(2**40)) < F.lit(int(share * 2**40)))
    rows = docs.select(id_col, text_col).join(drawn, id_col).select(F.xxhash64(text_col, id_col), text_col, "toxic").collect()
    # In the order of their hashes, so that the tagger doesn't depend on how the rows are stored.
    return fit_tagger([(text, toxic) for _, text, toxic in sorted(rows, key=lambda r: (r[0], r[1] or "", r[2]))])


def score_toxicity(docs: DataFrame, tagger: ToxicTagger, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic_spans``, the offending words as (start, end, probability).

    Null and empty texts have no spans and the score of a text without toxic
    words.  Repeated rows score alike; columns of these names are replaced.
    """

    @pandas_udf("score double, spans array<struct<start:bigint,end:bigint,probability:double>>")
    def tag(texts: pd.Series) -> pd.DataFrame:
        found = [tagger.spans(t, 0.1) for t in texts]
        amounts = np.log(0.1 + np.array([sum(p for _, _, p in f) for f in found], dtype=float))
        named = [[{"start": a, "end": b, "probability": p} for a, b, p in f if p >= 0.5] for f in found]
        return pd.DataFrame({"score": tagger.score(amounts), "spans": named})

    tagged = docs.withColumn("_tag", tag(F.col(text_col)))
    return tagged.withColumns({"score": F.col("_tag.score"), "toxic_spans": F.col("_tag.spans")}).drop("_tag")


def without_toxic(docs: DataFrame, tagger: ToxicTagger, limit: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores under ``limit``."""

    @pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series(tagger.score(np.array([tagger.amount(t) for t in texts], dtype=float)) < limit)

    return docs.where(clean(F.col(text_col)))


def toxicity_of_documents(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Score of every document, and whether it reaches the threshold."""
    docs, labels = (spark.read.parquet(table_path(root, name)) for name in ("documents", "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), tagger_from_labels(docs, labels))
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "toxic_spans",
    )
