"""Mixing sources, languages and topics to target weights by iterative proportional fitting.

Documents fall into cells of one source, language and topic.  The cells'
token weights are scaled to the target share of each source, then of each
language, then of each topic, over and over, until all three agree.  Each
document is then kept with the probability that gives its cell this weight in a
sample of a fixed share of all tokens.  No document is needed twice: what is too
rare for its target is kept whole, and the rest of the sample keeps its size.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from mercato.session import checkpointed
from mercato.sources.tables import table_path

WORD = r"[^ \t-\r]+"
#: Sources and languages are evened out; topics keep their shares.
TEMPERATURE = {"source": 0.7, "lang": 0.7, "topic": 1.0}
#: Share of all tokens that a sample holds.
KEPT = 0.7
#: How much further than for its own target a value may be lifted or lowered to make up for other axes.
SLACK = 2.0
AXES = ("source", "lang", "topic")
#: Up to so many cells, about 10 MB, are sent to every task; more are joined by a shuffle.
BROADCAST_CELLS = 100_000

_log = logging.getLogger(__name__)


def topic_of(text: Column) -> Column:
    """A coarse topic from the form of a text: tables, licence notices or prose."""
    return (
        F.when(text.contains(" | "), "table").when(text.rlike("(?i)licen[sc]ed? |copyright"), "legal").otherwise("prose")
    )


def fitted_weights(
    cells: DataFrame,
    axes: Sequence[str] = AXES,
    targets: Mapping[str, DataFrame] | None = None,
    temperature: Mapping[str, float] = TEMPERATURE,
    tolerance: float = 1e-4,
    max_rounds: int = 8,
    kept: float | None = None,
) -> DataFrame:
    """``cells`` (axes and ``tokens``) with ``weight``, their share of the mix, raked to the targets of every axis.

    ``targets`` has, for an axis, a table of its value and ``share``; values it
    lacks get none.  An axis without a table aims at its own shares of tokens
    raised to its ``temperature``; below 1, this lifts rare values.

    With ``kept``, the mix is to hold that share of all tokens and no cell can
    give more than it has: values too rare for their target are taken whole,
    and the others share the rest in proportion to theirs.

    Targets of different axes can contradict each other, as when most of a
    source is in a language found nowhere else.  No value is lifted or lowered
    more than ``SLACK`` times beyond what its own target asks for, so that
    such targets are missed, with a warning, instead of emptying the cells around them.
    Cells are few, one for each combination of values, and are fitted in one
    task, a few sweeps a job.
    """
    every = Window.partitionBy()
    fitted = cells.coalesce(1)
    for axis in axes:
        if targets and axis in targets:
            wanted = targets[axis].select(F.col(axis).alias("_value"), F.col("share").cast("double").alias("_share"))
            fitted = fitted.join(F.broadcast(wanted), F.col(axis).eqNullSafe(F.col("_value")), "left")
            fitted = fitted.withColumn(f"_{axis}", F.coalesce("_share", F.lit(0.0))).drop("_value", "_share")
        else:
            lifted = F.pow(F.sum("tokens").over(Window.partitionBy(axis)), F.lit(temperature[axis]))
            fitted = fitted.withColumn(f"_{axis}", lifted)
    usable = F.when(F.least(F.lit(1.0), *[F.col(f"_{axis}") for axis in axes]) > 0, F.col("tokens")).otherwise(0)
    fitted = fitted.withColumn("weight", F.coalesce(F.try_divide(usable, F.sum("tokens").over(every)), F.lit(0.0)))
    fitted = fitted.withColumn("_most", F.col("weight") / F.lit(kept or 1.0))
    size = F.least(F.lit(1.0), F.sum("_most").over(every))
    for axis in axes:
        own = Window.partitionBy(axis)
        part = F.coalesce(F.try_divide(F.col(f"_{axis}") * F.col("_most"), F.sum("_most").over(own)), F.lit(0.0))
        fitted = _scaled(fitted.withColumn("_part", part), "_part", every, size, kept)
        fitted = fitted.withColumn(f"_{axis}", F.sum(_given("_part", kept)).over(own)).drop("_part")
        need = F.coalesce(F.try_divide(F.col(f"_{axis}"), F.sum("weight").over(own)), F.lit(1.0))
        fitted = fitted.withColumns({f"_need_{axis}": need, f"_lift_{axis}": F.lit(1.0)})
    fitted, gap = checkpointed(fitted).coalesce(1), None
    for _ in range(max_rounds):
        for _ in range(5):
            for axis in axes:
                fitted = _scaled(fitted, "weight", Window.partitionBy(axis), F.col(f"_{axis}"), kept, axis)
        fitted = checkpointed(fitted).coalesce(1)
        given = _given("weight", kept)
        gaps = [F.abs(F.sum(given).over(Window.partitionBy(axis)) - F.col(f"_{axis}")) for axis in axes]
        last, gap = gap, fitted.select(F.array_max(F.array(*gaps)).alias("gap")).agg(F.max("gap")).first()[0]
        if gap is None or gap <= tolerance or (last is not None and abs(last - gap) <= tolerance / 100):
            break
    if gap is not None and gap > tolerance:
        _log.warning("the targets of %s cannot all be met; shares in the mix are off by up to %.4f", ", ".join(axes), gap)
    return fitted.withColumn("weight", _given("weight", kept)).select(*cells.columns, "weight")


def _given(column: str, kept: float | None) -> Column:
    """What a cell gives to the mix: no more than it has, if the size of the mix is fixed."""
    return F.least(column, "_most") if kept else F.col(column)


def _scaled(
    cells: DataFrame, column: str, over: WindowSpec, wanted: Column, kept: float | None, axis: str | None = None
) -> DataFrame:
    """``cells`` with ``column`` multiplied by one factor in each window, so that what they give sums to ``wanted``.

    What cells give is a concave function of the factor, the least of the
    lines that take the fullest cells as whole and the others as free.  The
    factor sought is therefore the largest that any of these lines asks for.
    With ``axis``, the product of all factors so far stays within its bounds.
    """
    if kept:
        free = over.orderBy(F.try_divide(column, "_most")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        left = wanted - F.sum("_most").over(over) + F.sum("_most").over(free)
        cells = cells.withColumn("_factor", F.try_divide(left, F.sum(column).over(free)))
        cells = cells.withColumn("_factor", F.max("_factor").over(over))
    else:
        cells = cells.withColumn("_factor", F.try_divide(wanted, F.sum(column).over(over)))
    cells = cells.withColumn("_factor", F.coalesce("_factor", F.lit(1.0)))
    if axis:
        need, lift, one = F.col(f"_need_{axis}"), F.col(f"_lift_{axis}"), F.lit(1.0)
        lowest, highest = F.least(one, need) / F.lit(SLACK), F.greatest(one, need) * F.lit(SLACK)
        cells = cells.withColumn("_new", F.greatest(lowest, F.least(highest, lift * F.col("_factor"))))
        cells = cells.withColumns({"_factor": F.col("_new") / lift, f"_lift_{axis}": F.col("_new")}).drop("_new")
    return cells.withColumn(column, F.col(column) * F.col("_factor")).drop("_factor")


def _free_name(name: str, taken: Sequence[str]) -> str:
    """``name``, with underscores before it for as long as a column begins with it."""
    while any(c.lower().startswith(name) for c in taken):
        name = f"_{name}"
    return name


def sampling_probabilities(
    docs: DataFrame,
    text_col: str = "text",
    targets: Mapping[str, DataFrame] | None = None,
    temperature: Mapping[str, float] = TEMPERATURE,
    kept: float = KEPT,
    into: str = "mix",
) -> DataFrame:
    """``docs`` with a struct ``into`` of source, lang, topic, ``n_tokens`` and ``probability``.

    The sample is expected to hold the share ``kept`` of all tokens, or all
    that ``targets`` allow if that is less.  Topics come from the column ``topic``
    if there is one, else from the form of the texts.

    Null sources, languages and topics are values of their own.  Texts without
    words have no tokens to weigh and get the probability of their cell, or 0
    where a whole cell has none.  Repeated rows count and fare alike, an empty
    table gives an empty result, and all columns of ``docs`` come back unchanged.
    """
    if into.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"the documents already have a column {into}")
    own_topic = "topic" in (c.lower() for c in docs.columns)
    topic = F.col("topic") if own_topic else F.coalesce(topic_of(F.col(text_col)), F.lit("prose"))
    tokens = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    counted = docs.withColumn(into, F.struct("source", "lang", topic.alias("topic"), tokens.alias("n_tokens")))
    cells = checkpointed(counted.select(f"{into}.*").groupBy(*AXES).agg(F.sum("n_tokens").alias("tokens")))
    rates = fitted_weights(cells, targets=targets, temperature=temperature, kept=kept)
    most = F.col("tokens") / F.sum("tokens").over(Window.partitionBy()) / F.lit(kept)
    p = F.when(F.col("tokens") > 0, F.least(F.lit(1.0), F.col("weight") / most)).otherwise(0.0)
    cell = _free_name("_cell", counted.columns)
    rates = rates.select(F.struct(*AXES, p.alias("p")).alias(cell))
    # The cells have just been fitted in one task; up to this many they also travel to all, and no text is shuffled.
    if cells.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    same = [F.col(f"{into}.{a}").eqNullSafe(F.col(f"{cell}.{a}")) for a in AXES]
    probability = F.coalesce(F.col(f"{cell}.p"), F.lit(0.0))
    return counted.join(rates, same, "left").withColumn(into, F.col(into).withField("probability", probability)).drop(cell)


def drawn(id_col: str, text_col: str, probability: str, seed: int = 0) -> Column:
    """Whether a document with this probability is in the sample; the same for every run and for repeated rows."""
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col))), F.lit(2**40))
    return place < F.col(probability) * F.lit(float(2**40))


def sample_to_targets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", targets: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """The rows of ``docs`` that are drawn, with their own columns; odd rows fare as in :func:`sampling_probabilities`."""
    mix = _free_name("mix", docs.columns)
    weighed = sampling_probabilities(docs, text_col, targets, into=mix)
    return weighed.where(drawn(id_col, text_col, f"{mix}.probability")).drop(mix)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's cell, tokens and sampling probability, and whether it is in the mix."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "source", "lang")
    weighed = sampling_probabilities(docs)
    return weighed.select("doc_id", "mix.*", drawn("doc_id", "text", "mix.probability").alias("sampled"))
