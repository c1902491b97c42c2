"""Headered CSV ingestion by position.

Raw extracts name their columns differently from the declared schema
(``product_category_name`` for ``prod_catg_nm``), so files are read with
the declared schema applied by position: the header line is skipped, not
matched.  A line with too many or too few fields fails the load instead
of silently shifting or padding values.  A byte-order mark at the start of
the file is not data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.schema import SCHEMAS


def ingest_csv(spark: SparkSession, path: str, table: str, multiline: bool = False) -> DataFrame:
    """Read a headered CSV file (or folder) into ``table``'s declared columns, by position.

    ``multiline`` allows quoted line breaks (review texts); it stops Spark
    from splitting a file across tasks, so it is off unless needed.
    """
    # Without column pruning, malformed lines fail whichever columns are read.
    return spark.read.option("columnPruning", False).csv(
        path,
        schema=SCHEMAS[table],
        header=True,
        enforceSchema=True,
        mode="FAILFAST",
        quote='"',
        escape='"',
        multiLine=multiline,
        encoding="UTF-8",
    )


def load_csv_table(spark: SparkSession, path: str, table: str, out: str) -> DataFrame:
    """Read a headered CSV extract by position and write it as the typed Parquet table at ``out``."""
    ingest_csv(spark, path, table).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
