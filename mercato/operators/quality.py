"""Data-quality audits of the raw tables.

Spark's file readers do not enforce NOT NULL, keys or text widths, so
these audits report what a database would have rejected on load, plus
checks of rules the schema only states in words.  Every raw row counts,
exact repeats included.  Each audit scans a table once with one aggregate
(counts per column are computed side by side, then unpivoted).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.expressions import fits_type, is_valid_score, item_value
from mercato.schema import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, SCHEMAS, SOFT_REFERENCES, TEXT_LIMITS
from mercato.sources.tables import Tables, on_tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _column_counts(df: DataFrame, table: str, counts: dict[str, Column], widths: dict[str, int] | None = None):
    """One aggregate over ``df`` computing every count, unpivoted to (table, column, count).

    ``widths`` optionally adds each column's declared width as ``max_length``.
    """
    wide = df.agg(*[c.alias(name) for name, c in counts.items()])

    def fields(name: str) -> list[Column]:
        width = [F.lit(widths[name]).cast("int").alias("max_length")] if widths else []
        return [F.lit(name).alias("column_name"), F.col(name).alias("n"), *width]

    pairs = F.explode(F.array(*[F.struct(*fields(name)) for name in counts]))
    extra = ["p.max_length"] if widths else []
    return wide.select(F.lit(table).alias("table_name"), pairs.alias("p")).select(
        "table_name", "p.column_name", *extra, F.col("p.n").cast("long").alias("violations")
    )


@on_tables
def audit_not_null(t: Tables) -> DataFrame:
    """Null counts of every column declared NOT NULL or part of a primary key (14 rows)."""
    return _union(
        [
            _column_counts(t[table], table, {c: F.count_if(F.col(c).isNull()) for c in cols})
            for table, cols in NOT_NULL.items()
        ]
    )


AUDIT_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations "
    f"FROM {table}"
    for table, cols in NOT_NULL.items()
    for c in cols
)


@on_tables
def audit_primary_keys(t: Tables) -> DataFrame:
    """Per keyed table: key values held by several rows, and rows beyond one per key (8 rows)."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        per_key = t[table].groupBy(*key).agg(F.count("*").alias("n"))
        frames.append(
            per_key.agg(
                F.count_if(F.col("n") > 1).alias("duplicate_keys"),
                (F.coalesce(F.sum("n"), F.lit(0)) - F.count("*")).alias("excess_rows"),
            ).select(F.lit(table).alias("table_name"), "duplicate_keys", "excess_rows")
        )
    return _union(frames)


AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE n > 1) AS duplicate_keys, "
    f"coalesce(sum(n), 0) - count(*) AS excess_rows "
    f"FROM (SELECT count(*) AS n FROM {table} GROUP BY {', '.join(key)}) g"
    for table, key in PRIMARY_KEYS.items()
)


def _links_by_child(links) -> dict[str, list]:
    grouped: dict[str, list] = {}
    for link in links:
        grouped.setdefault(link[0], []).append(link)
    return grouped


def _missing_references(t: Tables, links, label: list[str]) -> DataFrame:
    """Child values with no equal parent value and their row counts, for many links in one join.

    ``links`` are tuples (child, column, parent, parent column, *labels).
    Every child table is scanned once (its linked columns are unpivoted) and
    every parent table once.  Child values are first counted per distinct
    value (so a value held by a third of the rows is one row before the
    join), then matched against all parent keys in a single outer join on
    (parent, value).  An outer join with a null test is used rather than an
    anti-join, which the optimizer would copy into every branch of the union.
    Returns the label columns, ``value`` and ``rows``.
    """
    children = []
    for child, child_links in _links_by_child(links).items():
        entries = [
            F.struct(
                F.lit(parent).alias("_parent"),
                F.col(column).alias("value"),
                *[F.lit(v).alias(n) for n, v in zip(label, extra)],
            )
            for _, column, parent, _, *extra in child_links
        ]
        children.append(t[child].select(F.explode(F.array(*entries)).alias("_e")).select("_e.*"))
    parents: dict[str, set] = {}
    for _, _, parent, parent_column, *_ in links:
        parents.setdefault(parent, set()).add(parent_column)
    keys = [
        t[parent]
        .select(F.explode(F.array(*[F.col(c) for c in sorted(cols)])).alias("value"))
        .select(F.lit(parent).alias("_parent"), "value", F.lit(True).alias("_found"))
        for parent, cols in parents.items()
    ]
    values = (
        _union(children)
        .where(F.col("value").isNotNull())
        .groupBy("_parent", "value", *label)
        .agg(F.count("*").alias("rows"))
    )
    # Parent values can repeat (a zip has many samples), and one can hold much of its table.
    return (
        values.join(_union(keys).distinct(), ["_parent", "value"], "left")
        .where(F.col("_found").isNull())
        .select(*label, "value", "rows")
    )


@on_tables
def audit_foreign_keys(t: Tables) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent row, for the six links."""
    labelled = [(c, col, p, pc, c, col, p) for c, col, p, pc in FOREIGN_KEYS]
    label = ["child_table", "child_column", "parent_table"]
    orphans = _missing_references(t, labelled, label).groupBy(*label).agg(F.sum("rows").alias("orphan_rows"))
    links = t.spark.createDataFrame([(c, col, p) for c, col, p, _ in FOREIGN_KEYS], ", ".join(f"{n} string" for n in label))
    return links.join(orphans, label, "left").select(
        *label, F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows")
    )


AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, "
    f"count(*) AS orphan_rows FROM {child} c "
    f"WHERE c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{column})"
    for child, column, parent, pcol in FOREIGN_KEYS
)


@on_tables
def audit_column_types(t: Tables) -> DataFrame:
    """Text values longer than their declared width, for every text column (29 rows)."""
    return _union(
        [
            _column_counts(
                t[table], table, {c: F.count_if(F.length(F.col(c)) > n) for c, n in limits.items()}, limits
            )
            for table, limits in TEXT_LIMITS.items()
        ]
    )


AUDIT_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
    f"count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {table}"
    for table, limits in TEXT_LIMITS.items()
    for c, n in limits.items()
)


@on_tables
def audit_soft_references(t: Tables) -> DataFrame:
    """Category codes without a translation and zips without a coordinate sample."""
    labelled = [(c, col, p, pc, link) for link, c, col, p, pc in SOFT_REFERENCES]
    return _missing_references(t, labelled, ["link"]).groupBy("link", "value").agg(
        F.sum("rows").cast("long").alias("rows")
    )


AUDIT_SOFT_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{link}' AS link, c.{column} AS value, count(*) AS rows FROM {child} c "
    f"WHERE c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{column}) "
    f"GROUP BY c.{column}"
    for link, child, column, parent, pcol in SOFT_REFERENCES
)


@on_tables
def audit_zip_duplicates(t: Tables) -> DataFrame:
    """Zips with several coordinate samples: rows and distinct points per zip."""
    return (
        t.geolocation.groupBy("zip_cd")
        .agg(F.count("*").alias("rows"), F.count_distinct("latitude", "longitude").alias("distinct_points"))
        .where(F.col("rows") > 1)
    )


AUDIT_ZIP_DUPLICATES_SQL = """
SELECT zip_cd, count(*) AS rows,
       count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                           THEN (latitude, longitude) END) AS distinct_points
FROM geolocation GROUP BY 1 HAVING count(*) > 1
"""


@on_tables
def audit_payment_totals(t: Tables) -> DataFrame:
    """Orders whose payments do not add up to their items' price plus freight (raw rows)."""
    paid = t.order_payment.groupBy("order_id").agg(F.sum("payment_val").cast("decimal(20,2)").alias("paid"))
    billed = t.order_item.groupBy("order_id").agg(F.sum(item_value()).cast("decimal(20,2)").alias("billed"))
    return (
        paid.join(billed, "order_id", "full")
        .where(~F.col("paid").eqNullSafe(F.col("billed")))
        .select("order_id", "paid", "billed", (F.col("paid") - F.col("billed")).alias("difference"))
    )


AUDIT_PAYMENT_TOTALS_SQL = """
WITH p AS (SELECT order_id, CAST(sum(payment_val) AS DECIMAL(20,2)) AS paid FROM order_payment GROUP BY 1),
b AS (SELECT order_id, CAST(sum(price + freight_val) AS DECIMAL(20,2)) AS billed FROM order_item GROUP BY 1)
SELECT coalesce(p.order_id, b.order_id) AS order_id, p.paid, b.billed, p.paid - b.billed AS difference
FROM p FULL OUTER JOIN b ON p.order_id = b.order_id
WHERE p.paid IS DISTINCT FROM b.billed
"""


@on_tables
def audit_review_scores(t: Tables) -> DataFrame:
    """Every stored review score value with its row count and whether it is a valid 1-5 score."""
    return (
        t.order_review.groupBy("review_score")
        .agg(F.count("*").alias("rows"))
        .withColumn("is_valid", is_valid_score("review_score"))
    )


AUDIT_REVIEW_SCORES_SQL = """
SELECT review_score, count(*) AS rows, coalesce(review_score IN ('1','2','3','4','5'), false) AS is_valid
FROM order_review GROUP BY 1
"""

AUDITS = {
    "audit_not_null": audit_not_null,
    "audit_primary_keys": audit_primary_keys,
    "audit_foreign_keys": audit_foreign_keys,
    "audit_column_types": audit_column_types,
    "audit_soft_references": audit_soft_references,
    "audit_zip_duplicates": audit_zip_duplicates,
    "audit_payment_totals": audit_payment_totals,
    "audit_review_scores": audit_review_scores,
}


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    return F.explode(F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for reason, cond in rules])))


def _item_rules() -> list[tuple[str, Column]]:
    return [
        ("null_price", F.col("price").isNull()),
        ("null_freight", F.col("freight_val").isNull()),
        ("null_product", F.col("prod_id").isNull()),
        ("null_seller", F.col("seller_id").isNull()),
    ]
def _payment_rules() -> list[tuple[str, Column]]:
    return [
        ("null_value", F.col("payment_val").isNull()),
        ("negative_value", F.col("payment_val") < 0),
        ("bad_installments", F.col("payment_installmnt_no").isNull() | (F.col("payment_installmnt_no") < 0)),
    ]
def _review_rules() -> list[tuple[str, Column]]:
    return [
        ("bad_score", ~is_valid_score("review_score")),
        ("long_title", F.length("review_cmt_title") > 50),
        ("long_message", F.length("review_cmt_msg") > 250),
    ]


@on_tables
def quarantine_invalid_rows(t: Tables) -> DataFrame:
    """Raw item, payment and review rows that break type or value rules, one row per reason.

    Each table is scanned once: every row gets the array of reasons it
    breaks, which is exploded; clean rows yield nothing.
    """
    specs = [
        ("order_item", t.order_item, F.col("order_id"), F.col("order_item_id").cast("string"), _item_rules()),
        ("order_payment", t.order_payment, F.col("order_id"), F.col("payment_seq_no").cast("string"), _payment_rules()),
        ("order_review", t.order_review, F.col("review_id"), F.col("order_id"), _review_rules()),
    ]
    frames = [
        df.select(
            F.lit(table).alias("table_name"), key1.alias("key1"), key2.alias("key2"), _reasons(rules).alias("reason")
        )
        for table, df, key1, key2, rules in specs
    ]
    return _union(frames).distinct()


QUARANTINE_INVALID_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'order_item' AS table_name, order_id AS key1, CAST(order_item_id AS VARCHAR) AS key2, r.reason
  FROM order_item, (VALUES ('null_price'), ('null_freight'), ('null_product'), ('null_seller')) r(reason)
  WHERE (r.reason = 'null_price' AND price IS NULL) OR (r.reason = 'null_freight' AND freight_val IS NULL)
     OR (r.reason = 'null_product' AND prod_id IS NULL) OR (r.reason = 'null_seller' AND seller_id IS NULL)
  UNION ALL
  SELECT 'order_payment', order_id, CAST(payment_seq_no AS VARCHAR), r.reason
  FROM order_payment, (VALUES ('null_value'), ('negative_value'), ('bad_installments')) r(reason)
  WHERE (r.reason = 'null_value' AND payment_val IS NULL) OR (r.reason = 'negative_value' AND payment_val < 0)
     OR (r.reason = 'bad_installments' AND (payment_installmnt_no IS NULL OR payment_installmnt_no < 0))
  UNION ALL
  SELECT 'order_review', review_id, order_id, r.reason
  FROM order_review, (VALUES ('bad_score'), ('long_title'), ('long_message')) r(reason)
  WHERE (r.reason = 'bad_score' AND NOT coalesce(review_score IN ('1','2','3','4','5'), false))
     OR (r.reason = 'long_title' AND length(review_cmt_title) > 50)
     OR (r.reason = 'long_message' AND length(review_cmt_msg) > 250)
) q
"""


def raw_strings(df: DataFrame) -> DataFrame:
    """Every column as text, as an extract arrives before typing."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def audit_raw_values(raw: DataFrame, table: str) -> DataFrame:
    """On an all-text extract of ``table``: per typed column, values that do not fit the declared type.

    A violation is a non-null text that is not a value of the column's
    declared type (see :func:`~mercato.functions.expressions.fits_type`): a
    number too large for its decimal, a non-number in an integer column, a date
    that does not exist, or blank text.  One aggregate over the extract.
    """
    typed = [f for f in SCHEMAS[table] if f.dataType.simpleString() != "string"]
    counts = {f.name: F.count_if(~fits_type(f.name, f.dataType)) for f in typed}
    types = {f.name: f.dataType.simpleString() for f in typed}
    return _column_counts(raw, table, counts).select(
        "table_name",
        "column_name",
        F.create_map(*[x for name, t in types.items() for x in (F.lit(name), F.lit(t))])[F.col("column_name")].alias(
            "declared_type"
        ),
        "violations",
    )
