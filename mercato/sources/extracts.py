"""Raw CSV extracts: a lossless form, and a load that checks every value.

Files from outside arrive as text, and a single price or date that does not
fit must neither stop the load nor turn into a null unseen.  So extracts are
read as text, every value is held against its column's declared type and
width, and the rows split into two outputs:

* ``<out>/tables/<table>.parquet`` has the rows in which every value fits, typed;
* ``<out>/rejected/<table>.parquet`` has the others as they came, with the
  values that do not fit.  :func:`rejected_values` lists these for all tables.

In the CSV form that :func:`write_extract` writes, a null is an empty field and
an empty text a quoted one, so both survive, as do line breaks and quotes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.expressions import fits_type
from mercato.schema import SCHEMAS, TABLE_NAMES, TEXT_LIMITS
from mercato.session import new_run_dir
from mercato.sources.tables import read_table, store_table, table_path

CSV_FORM = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
#: Stands for a quoted empty field while Spark parses; Unicode bars this character from text.
EMPTY = chr(0xFDD0)
MALFORMED = "_malformed"


def extract_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.csv"


def write_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV, replacing what the folder held; every column becomes text."""
    df.select(*[F.col(c).cast("string") for c in df.columns]).write.mode("overwrite").options(**CSV_FORM).csv(path)


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """An extract of ``table`` as text, by position, and ``_malformed``: lines with too few or too many fields.

    Texts may hold line breaks, so a file is read by one task; an extract of
    several files is read in parallel.
    """
    names = [f.name for f in SCHEMAS[table]]
    raw = spark.read.options(
        **CSV_FORM,
        multiLine=True,
        enforceSchema=True,
        columnPruning=False,
        emptyValue=EMPTY,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=MALFORMED,
    ).csv(path, schema=", ".join(f"`{n}` string" for n in [*names, MALFORMED]))
    return raw.select(*[F.when(F.col(n) == EMPTY, "").otherwise(F.col(n)).alias(n) for n in names], MALFORMED)


def misfits(table: str) -> Column:
    """The values of a text row that its columns can't hold: an array of (column_name, value).

    A value is a misfit if it isn't a value of the declared type or, in a text
    column, is longer than declared.  Nulls always fit.  A malformed line is one
    misfit without a column.
    """
    limits = TEXT_LIMITS[table]
    found = [(None, F.col(MALFORMED).isNotNull(), F.col(MALFORMED))]
    for field in SCHEMAS[table]:
        value = F.col(field.name)
        fits = F.length(value) <= limits[field.name] if field.name in limits else fits_type(value, field.dataType)
        found.append((field.name, F.col(MALFORMED).isNull() & ~fits, value))
    entries = [F.when(bad, F.struct(F.lit(c).cast("string").alias("column_name"), v.alias("value"))) for c, bad, v in found]
    return F.array_compact(F.array(*entries))


def load_extract(spark: SparkSession, extracts: str, table: str, out: str) -> None:
    """Split one extract into its typed table and its rejected rows; a rerun replaces both."""
    fields = SCHEMAS[table].fields
    judged = read_extract(spark, extract_path(extracts, table), table).withColumn("misfits", misfits(table))
    fitting = judged.where(F.size("misfits") == 0)
    store_table(fitting.select(*[F.col(f.name).cast(f.dataType) for f in fields]), table_path(f"{out}/tables", table))
    rejected = judged.where(F.size("misfits") > 0).select(F.struct(*[f.name for f in fields]).alias("row"), "misfits")
    store_table(rejected, table_path(f"{out}/rejected", table))


def rejected_values(spark: SparkSession, out: str) -> DataFrame:
    """Every value that kept a row out of its table: table_name, column_name, value and the row as JSON."""
    frames = [
        spark.read.parquet(table_path(f"{out}/rejected", table))
        .select(F.to_json("row").alias("row"), F.explode("misfits").alias("m"))
        .select(F.lit(table).alias("table_name"), "m.column_name", "m.value", "row")
        for table in TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, frames)


def _column_counts(spark: SparkSession, table: str, out: str) -> DataFrame:
    """Non-null fields, misfits and loaded rows per column: one row from each output of a table."""
    names = [f.name for f in SCHEMAS[table]]

    def is_bad(name: str) -> Column:
        return F.exists("misfits", lambda m: m["column_name"] == name)

    none = F.lit(0).cast("long")
    outputs = [
        (read_table(spark, f"{out}/tables", table), "", lambda _: none, F.count("*")),
        (spark.read.parquet(table_path(f"{out}/rejected", table)), "row.", lambda n: F.count_if(is_bad(n)), none),
    ]
    frames = []
    for df, prefix, bad, rows in outputs:
        counts = [F.struct(F.count(prefix + n).alias("filled"), bad(n).alias("bad")).alias(n) for n in names]
        entries = [F.struct(F.lit(n).alias("column_name"), f"{n}.filled", f"{n}.bad") for n in names]
        wide = df.agg(rows.alias("rows_loaded"), *counts)
        frames.append(wide.select(F.lit(table).alias("table_name"), F.explode(F.array(*entries)).alias("c"), "rows_loaded"))
    return reduce(DataFrame.union, frames).select("table_name", "c.*", "rows_loaded")


def load_csv_extracts(spark: SparkSession, extracts: str, out: str | None = None) -> DataFrame:
    """Load ``<extracts>/<table>.csv`` of all nine tables and summarise every column.

    Every row in which all values fit is loaded, repeats included; the others
    are written as rejected.  The summary has, per table and column, the
    non-null fields, the misfits among them and the rows loaded into the table;
    it is counted on what was written.  Every output is replaced as a whole, so
    a rerun or a restart after a failure gives the same tables.
    """
    root = out.rstrip("/") if out else new_run_dir(spark, "csv_extracts")
    for table in TABLE_NAMES:
        load_extract(spark, extracts, table, root)
    counts = reduce(DataFrame.unionByName, [_column_counts(spark, table, root) for table in TABLE_NAMES])
    summary = counts.groupBy("table_name", "column_name").agg(
        *[F.sum(n).alias(n) for n in ("filled", "bad", "rows_loaded")]
    )
    store_table(summary.coalesce(1), f"{root}/summary")
    return spark.read.parquet(f"{root}/summary")
