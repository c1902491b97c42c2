"""Raw CSV extracts: nothing is lost on the way, and rows with a value that does not fit are set apart."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import fixture
from mercato.functions.expressions import fits_type
from mercato.schema import SCHEMAS, TABLE_NAMES
from mercato.sources import extracts
from mercato.sources.tables import read_table

# Made-up texts that CSV readers and writers tend to change.
AWKWARD = [None, "", " ", " a ", "a\rb", "a\nb", "a\r\nb", 'say "x"', '"', '""', "\\", "\\N", ",", "é😀", "#x", "\n", "null", "'", 'x",\n"y']


def _folder() -> str:
    return tempfile.mkdtemp(prefix="extracts-", dir="/tmp")


def test_texts_nulls_and_empty_texts_survive(spark):
    rows = [(f"c{k:02d}", v, v) for k, v in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, "a string, b string, c string").select("a", "b", "c", F.lit("x"), F.lit(None))
    path = f"{_folder()}/customers.csv"
    extracts.write_extract(df.toDF(*SCHEMAS["customers"].names), path)
    got = extracts.read_extract(spark, path, "customers").orderBy("cust_id").collect()
    assert [(r[0], r[1], r[2]) for r in got] == rows
    assert all(r[extracts.MALFORMED] is None for r in got)


@pytest.mark.parametrize(
    "column,good,bad",
    [
        ("price", ["1", "1234.50", "-0.01", "12.3400"], ["12345.67", "1.234", "", " 1", "1e2", "n/a", "1,5"]),
        ("order_item_id", ["7", "-2147483648", "+1"], ["2147483648", "1.0", "", "٣", "7 "]),
        ("shipping_limit_ts", ["2018-02-28 23:59:59", "2016-02-29T00:00:00.123456"],
         ["2018-02-30 10:00:00", "31/12/2017", "2018-02-03", "2018-01-01 24:00:00", "2018-01-01 10:00:00Z"]),
    ],
)
def test_only_whole_values_of_the_type_fit(spark, column, good, bad):
    dtype = SCHEMAS["order_item"][column].dataType
    df = spark.createDataFrame([(v,) for v in [*good, *bad, None]], "v string")
    assert [r[0] for r in df.select(fits_type("v", dtype)).collect()] == [True] * len(good) + [False] * len(bad) + [None]


def _write_fixture(root: str, **overrides: str) -> None:
    for name in TABLE_NAMES:
        names = SCHEMAS[name].names
        text = overrides.get(name, fixture.CSV.get(name))
        records = fixture.csv.DictReader(fixture.io.StringIO(text)) if text else []
        lines = [",".join(names)] + [",".join(r.get(n) or "" for n in names) for r in records]
        with open(os.path.join(root, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_rows_that_do_not_fit_are_rejected_whole_and_a_rerun_replaces_them(spark):
    items = """order_id,order_item_id,prod_id,seller_id,price,freight_val
o1,1,p1,s1,50.00,5.00
o1,1,p1,s1,50.00,5.00
o2,x,p2,s1,45.00,12345.67
o3,1,p2,s1,,5.00"""
    source, out = _folder(), _folder()
    _write_fixture(source, order_item=items)
    summary = {(r[0], r[1]): tuple(r)[2:] for r in extracts.load_csv_extracts(spark, source, out).collect()}
    assert len(summary) == 52
    assert summary["order_item", "order_item_id"] == (4, 1, 3)
    assert summary["order_item", "price"] == (3, 0, 3)
    assert summary["order_item", "freight_val"] == (4, 1, 3)
    assert summary["geolocation", "city"] == (0, 0, 0)
    kept = read_table(spark, f"{out}/tables", "order_item").select("order_id", "price").orderBy("order_id").collect()
    assert [tuple(r) for r in kept] == [("o1", Decimal("50.00")), ("o1", Decimal("50.00")), ("o3", None)]
    rejected = extracts.rejected_values(spark, out).select("table_name", "column_name", "value").orderBy("column_name")
    assert [tuple(r) for r in rejected.collect()] == [
        ("order_item", "freight_val", "12345.67"),
        ("order_item", "order_item_id", "x"),
    ]
    _write_fixture(source)
    extracts.load_csv_extracts(spark, source, out)
    assert extracts.rejected_values(spark, out).count() == 0
    assert read_table(spark, f"{out}/tables", "order_item").count() == len(fixture.rows("order_item"))
    first = read_table(spark, f"{out}/tables", "purchase_orders").orderBy("order_id").first()
    assert first.order_purchase_ts == datetime(2017, 12, 5, 23)


def test_a_line_with_a_wrong_number_of_fields_is_rejected_with_its_text(spark):
    source, out = _folder(), _folder()
    _write_fixture(source)
    with open(f"{source}/prod_catg_nm_eng.csv", "w", encoding="utf-8") as fh:
        fh.write("code,name\na,b\nalone\none,two,three\nlong," + "x" * 51 + "\n")
    extracts.load_csv_extracts(spark, source, out)
    assert [tuple(r) for r in read_table(spark, f"{out}/tables", "prod_catg_nm_eng").collect()] == [("a", "b")]
    values = extracts.rejected_values(spark, out).select("column_name", "value").collect()
    assert sorted((r[0] or "", r[1].strip()) for r in values) == [
        ("", "alone"),
        ("", "one,two,three"),
        ("prod_catg_nm_eng", "x" * 51),
    ]
