"""Sources and exactly-once sinks for the streaming jobs.

Aggregating streams run in ``update`` mode: every micro-batch emits only
the keys whose figures changed.  :func:`changelog_writer` stores each
batch's updated rows in a folder named by the batch id, overwriting that
folder if the batch is replayed after a failure, so the stored history is
exactly once.  :func:`latest_rows` reads the current figures back as the
newest version of every key.

Append-only streams (alerts, deduplicated rows) use Spark's Parquet file
sink, whose commit log already makes them exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.schema import SCHEMAS

BATCH = "batch_id"


def read_feed(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``table`` rows from Parquet files arriving under ``path``.

    Each micro-batch takes all new files, or at most ``files_per_trigger``.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each batch's updated rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """The newest stored version of every key of a changelog written by :func:`changelog_writer`."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*key, BATCH)]
    newest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return newest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def start_update_stream(
    df: DataFrame, out: str, checkpoint: str, name: str, available_now: bool = True
):
    """Start an aggregating stream whose updates go to a changelog at ``out``."""
    writer = (
        df.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(changelog_writer(out))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_append_stream(
    df: DataFrame, out: str, checkpoint: str, name: str, available_now: bool = True
):
    """Start an append-only stream into a Parquet table at ``out`` (exactly once)."""
    writer = (
        df.writeStream.queryName(name)
        .outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
