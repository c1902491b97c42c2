"""Which URLs to crawl: allow and block rules by host and path, and boosted trees for the rest.

Rules come first, and the longest that fits wins.  URLs that no rule covers are
judged by gradient-boosted trees over the look of a URL: its length, depth,
share of digits, entropy and parameters, and how often URLs under the same host
suffixes are blocked.  The trees learn from the URLs that the rules decide.  Block
rules name only what is bad, so the URLs beside them take part too, as allowed
ones of less weight: else a suffix with a few blocked sections would look bad as a whole.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import checkpointed
from mercato.sources.tables import table_path

#: (verdict, host and path): each covers its host, all subdomains, and every path that starts so.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: The trees learn from at most so many labelled URLs, drawn by hash.
SAMPLE_URLS = 20_000
#: Suffixes with few labelled URLs are pulled towards the share of blocked ones among all, as if they had so many more.
PRIOR_URLS = 20
#: Weight of a URL that no rule decides, beside 1 for the others.
UNLISTED_WEIGHT = 0.5
TREES = 20
DEPTH = 4

URL_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
LOOKS = ("url_chars", "path_depth", "digit_share", "entropy", "parameters", "host_labels")
SUFFIXES = ("blocked_under_top", "blocked_under_domain")


def host_of(url: Column) -> Column:
    """Between ``://`` and the path, A-Z lower-cased; empty for a null URL or one without ``://``."""
    host = F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """From the host's end up to the query or fragment; empty where :func:`host_of` finds no host part."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, else null; a rule listed twice counts as first listed."""
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        own, start = rule[: rule.index("/")], rule[rule.index("/") :]
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(start)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters in bits; all beyond ASCII count as one."""
    plain = F.regexp_replace(text, r"[^\x00-\x7F]", "\x7f")
    length = F.length(plain)

    def term(total: Column, c: Column) -> Column:
        share = (length - F.length(F.replace(plain, c, F.lit("")))) / length
        return total - share * F.log2(share)

    return F.aggregate(F.array_distinct(F.split(plain, "")), F.lit(0.0), lambda t, c: F.when(c == "", t).otherwise(term(t, c)))


def with_looks(urls: DataFrame, url: str, host: str, path: str) -> DataFrame:
    """Add the numbers that the trees see, and the host's last label and last two labels as ``_top``, ``_domain``."""
    text = F.coalesce(F.col(url), F.lit(""))
    query = F.regexp_extract(text, r"\?([^#]*)", 1)
    looks = {
        "url_chars": F.length(text),
        "path_depth": F.regexp_count(F.col(path), F.lit("[^/]+")),
        "digit_share": F.coalesce(F.try_divide(F.regexp_count(text, F.lit("[0-9]")), F.length(text)), F.lit(0.0)),
        "entropy": _entropy(text),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "host_labels": F.regexp_count(F.col(host), F.lit("[^.]+")),
    }
    suffixes = {"_top": F.substring_index(host, ".", -1), "_domain": F.substring_index(host, ".", -2)}
    return urls.withColumns({name: c.cast("double") for name, c in looks.items()} | suffixes)


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees with the blocked share of each suffix; ``trees`` is None if all labels were alike."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float

    def with_suffix_shares(self, looked: DataFrame) -> DataFrame:
        for name, key in zip(SUFFIXES, ("_top", "_domain")):
            shares = self.suffixes.select(F.col("suffix").alias(key), F.col("share").alias(name))
            looked = looked.join(shares, key, "left").fillna({name: self.blocked_share})
        return looked

    def score(self, looked: DataFrame) -> DataFrame:
        """Add ``block_score``, the probability that a URL should be blocked, to rows of :func:`with_looks`."""
        if self.trees is None:
            return looked.withColumn("block_score", F.lit(self.blocked_share))
        scored = self.trees.transform(_assembled(self.with_suffix_shares(looked)))
        return scored.withColumn("block_score", vector_to_array("_probability")[1])


def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[*LOOKS, *SUFFIXES], outputCol="_features").transform(df)


def train(labelled: DataFrame, sample_urls: int = SAMPLE_URLS, seed: int = 11) -> UrlModel:
    """Fit on rows of :func:`with_looks` that have ``blocked`` (boolean; null rows are left out) and ``weight``.

    The suffixes' shares cover all labelled rows, the trees a sample of
    ``sample_urls``.  Without labels nothing is blocked.
    """
    known = labelled.where(F.col("blocked").isNotNull()).withColumn("label", F.col("blocked").cast("double"))
    suffix = F.explode(F.array_distinct(F.array("_top", "_domain"))).alias("suffix")
    sums = F.sum(F.col("label") * F.col("weight")).alias("blocked"), F.sum("weight").alias("urls")
    counted = checkpointed(known.select(suffix, "label", "weight").groupBy("suffix").agg(*sums))
    drawn = known.select("label", "weight", *LOOKS, "_top", "_domain")
    drawn = checkpointed(drawn.orderBy(F.xxhash64(*LOOKS, "_domain"), *drawn.columns).limit(sample_urls))
    total = drawn.agg(F.try_divide(*[F.sum(v) for v in (F.col("label") * F.col("weight"), F.col("weight"))])).first()[0] or 0.0
    shares = counted.select("suffix", ((F.col("blocked") + total * PRIOR_URLS) / (F.col("urls") + PRIOR_URLS)).alias("share"))
    model = UrlModel(None, shares, total)
    if total in (0.0, 1.0):
        return model
    rows = _assembled(model.with_suffix_shares(drawn)).select("label", "weight", "_features")
    trees = GBTClassifier(
        labelCol="label", featuresCol="_features", predictionCol="_prediction", weightCol="weight",
        maxIter=TREES, maxDepth=DEPTH, seed=seed,
    )
    trees = trees.setProbabilityCol("_probability").setRawPredictionCol("_raw")
    return UrlModel(trees.fit(rows), shares, total)


def judge_urls(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Sequence[tuple[str, str]] = RULES
) -> DataFrame:
    """Per page: id, ``host``, ``path``, the ``rule`` that decides (or null), ``verdict`` and ``block_score``.

    The trees judge the URLs that no rule decides, and block from a score of 0.5 on.  Null URLs and such without ``://`` have an
    empty host and path, so that no rule fits.  Repeated rows fare alike; an empty table gives an
    empty result; other columns are left out.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col), url.alias("_url"), host_of(url).alias("host"), path_of(url).alias("path"))
    parts = parts.withColumn("_rule", deciding_rule(F.col("host"), F.col("path"), rules))
    looked = with_looks(parts, "_url", "host", "path")
    labels = {
        "blocked": F.coalesce(F.col("_rule.verdict") == "block", F.lit(False)),
        "weight": F.when(F.col("_rule").isNotNull(), 1.0).otherwise(UNLISTED_WEIGHT),
    }
    scored = train(looked.withColumns(labels)).score(looked)
    judged = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        id_col, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", judged).alias("verdict"), "block_score",
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL with its rule and verdict."""
    return judge_urls(spark.read.parquet(table_path(root, "pages")).select("page_id", "url"))
