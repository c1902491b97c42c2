"""Typed access to the nine marketplace tables.

``Tables`` bundles the raw tables as lazy DataFrames.  Each table is read
with its declared schema (never inferred), so a file whose columns drift
from the declaration fails at read time instead of producing wrong
numbers later.  Every report in :mod:`mercato.plans` takes a ``Tables``;
the :func:`on_tables` decorator also lets it be called as
``report(spark, folder)`` where ``folder`` holds ``<table>.parquet``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from mercato.schema import SCHEMAS, TABLE_NAMES
from mercato.sources.csv import ingest_csv


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root/<name>.parquet`` with its declared columns and types."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; expected one of {', '.join(TABLE_NAMES)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def store_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "overwrite"):
    """Write a typed table as Parquet, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class Tables:
    """The nine raw tables, read on first use.

    Build one from a folder of Parquet tables with :meth:`read`, from CSV
    extracts with :meth:`read_csv`, or from ready DataFrames (for instance
    in tests) with :meth:`of`.
    """

    def __init__(
        self,
        loader: Callable[[str], DataFrame],
        spark: SparkSession | None = None,
        facts: Mapping[str, DataFrame | Callable[[], DataFrame]] | None = None,
    ):
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}
        self._facts = dict(facts or {})
        self.spark = spark

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> Tables:
        return cls(lambda name: read_table(spark, root, name), spark)

    @classmethod
    def read_csv(cls, spark: SparkSession, root: str) -> Tables:
        """Tables from headered CSV extracts ``root/<table>.csv``, read by position.

        Review texts may hold quoted line breaks, so that file is read as
        multi-line CSV; the others stay splittable.
        """
        return cls(
            lambda name: ingest_csv(spark, f"{root.rstrip('/')}/{name}.csv", name, multiline=name == "order_review"),
            spark,
        )

    @classmethod
    def of(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
        """Tables from DataFrames; missing tables are empty with the declared schema."""

        def load(name: str) -> DataFrame:
            if name in frames:
                df = frames[name]
                return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])
            return spark.createDataFrame([], SCHEMAS[name])

        return cls(load, spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> Tables:
        """A copy with some tables swapped for other DataFrames."""
        parent = self

        def load(name: str) -> DataFrame:
            return frames[name] if name in frames else parent[name]

        return Tables(load, self.spark, self._facts)

    def with_facts(self, **facts: DataFrame | Callable[[], DataFrame]) -> Tables:
        """A copy that carries precomputed, already written facts (such as order revenue).

        Transforms that build a fact use the carried one instead of
        recomputing it, so a job running many reports derives it once.  A
        function is called for its fact when the first report asks for it.
        """
        parent = self
        return Tables(lambda name: parent[name], self.spark, {**self._facts, **facts})

    def fact(self, name: str) -> DataFrame | None:
        found = self._facts.get(name)
        if callable(found):
            found = self._facts[name] = found()
        return found

    def register_views(self, prefix: str = "") -> None:
        """Register every table as a temporary view, for users who prefer ``spark.sql``."""
        for name in TABLE_NAMES:
            self[name].createOrReplaceTempView(f"{prefix}{name}")


def as_tables(source: Tables | SparkSession, root: str | None) -> Tables:
    if isinstance(source, Tables):
        if root is not None:
            raise TypeError("a folder is only taken with a SparkSession; pass report parameters by name")
        return source
    if root is None:
        raise TypeError("a folder of tables is required when passing a SparkSession")
    return Tables.read(source, root)


def on_tables(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a report accept ``(tables, **params)`` or ``(spark, folder, **params)``.

    Report parameters (such as ``n`` or ``percent``) are keyword-only.
    """

    @functools.wraps(fn)
    def wrapper(source, root: str | None = None, /, **params):
        return fn(as_tables(source, root), **params)

    return wrapper
