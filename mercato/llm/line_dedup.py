"""Removing passages that repeat across a corpus, by overlapping windows of lines.

Each run of three consecutive non-blank lines is one window, and so is each
line or pair of lines with over 50 words, since a long passage may stand on a
line of its own between others that differ.  Windows that
occur more than once anywhere keep their first occurrence; the lines of all
later ones are removed, so a longer passage goes as the union of its windows.
The first appearance of every line in the corpus always stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import checkpointed
from mercato.sources.tables import table_path

WINDOW = 3
#: Fewer lines than a window count as one when they hold more words than this.
LONG = 50
WORD = r"[^ \t-\r]+"
_ALL = 2**30


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Per text with lines to remove: ``_key`` (of id and text) and ``_drop``, the positions of those lines.

    Windows carry 96 bits of hash.  They are counted with a partial
    aggregate, so a passage in a third of all texts sends one row per task.
    """
    numbered = F.transform(
        F.split(F.col(text_col), "\n", -1),
        lambda line, i: F.struct(
            i.alias("i"), F.btrim(line, F.lit(" \t\r")).alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words")
        ),
    )
    filled = F.col("_filled")
    # One entry for each line with the lines after it; entries near the end lack some.
    runs = F.arrays_zip(*[F.slice(filled, k + 1, _ALL).alias(f"l{k}") for k in range(window)])
    complete = F.filter(F.col("_runs"), lambda run, i: (i == 0) | run[f"l{window - 1}"].isNotNull())
    hashed = [F.transform(complete, lambda run: _hashed([run[f"l{k}"] for k in range(window)]))]
    hashed += [_long_runs(F.col("_runs"), size) for size in range(1, window)]
    windows = (
        docs.where(F.col(text_col).isNotNull())
        .select(
            F.col(id_col).alias("_id"),
            F.xxhash64(F.col(id_col), F.col(text_col)).alias("_key"),
            F.filter(numbered, lambda x: x["line"] != "").alias("_filled"),
        )
        .select("_id", "_key", runs.alias("_runs"))
        .select("_id", "_key", F.inline(F.concat(*hashed)))
    )
    stored = checkpointed(windows)
    first = F.min(F.struct("_id", "_key", "at"))
    # Written first, so that the join has two plain sides and Spark can split a passage that a third of all texts share.
    repeated = checkpointed(
        stored.groupBy("hash", "check").agg(F.count("*").alias("n"), first.alias("first")).where("n > 1")
    )
    later = (
        stored.join(repeated, ["hash", "check"])
        .where(F.struct("_id", "_key", "at") > F.col("first"))
        .select("_key", F.explode("lines").alias("line"))
    )
    return later.groupBy("_key").agg(F.collect_set("line").alias("_drop"))


def _long_runs(runs: Column, size: int) -> Column:
    """Windows of ``size`` lines with many words, but for a text of only these lines, which is a window anyway."""

    def is_long(run: Column, i: Column) -> Column:
        words = run["l0"]["words"]
        for k in range(1, size):
            words = words + run[f"l{k}"]["words"]
        return (words > LONG) & ((i > 0) | run[f"l{size}"].isNotNull())

    return F.transform(F.filter(runs, is_long), lambda run: _hashed([run[f"l{k}"] for k in range(size)]))


def _hashed(lines: list[Column]) -> Column:
    texts = [x["line"] for x in lines]
    return F.struct(
        F.xxhash64(*texts).alias("hash"),
        F.hash(*texts).alias("check"),
        lines[0]["i"].alias("at"),
        F.array_compact(F.array(*[x["i"] for x in lines])).alias("lines"),
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """``docs`` with repeated lines removed from the text, and ``n_lines`` and ``n_removed``.

    Lines compare without surrounding blanks; blank lines count for nothing
    and stay.  A text with fewer lines than ``window`` is one window of all
    its lines.  First means by id (nulls first), then by position; rows that repeat
    both id and text are one document and fare alike.  A null text stays null
    with no lines; existing columns of these names are replaced.
    """
    drops = repeated_lines(docs, id_col, text_col, window)
    # The lines cross the join as an array, so that they are split once and then looked up by position.
    split = docs.withColumns(
        {"_key": F.xxhash64(F.col(id_col), F.col(text_col)), text_col: F.split(F.col(text_col), "\n", -1)}
    )
    lines, dropped = F.col(text_col), F.col("_drop").isNotNull()
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_drop"))
    return (
        split.join(drops, "_key", "left")
        .withColumns(
            {
                "n_lines": F.when(lines.isNull(), 0).otherwise(F.size(lines)),
                "n_removed": F.when(dropped, F.size("_drop")).otherwise(0),
                text_col: F.array_join(
                    F.when(dropped, F.transform(kept, lambda i: F.get(lines, i))).otherwise(lines), "\n"
                ),
            }
        )
        .drop("_key", "_drop")
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text after removing passages that appeared earlier."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
