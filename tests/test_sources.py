"""Sources: CSV by position (header and byte-order mark skipped, malformed lines fail), typed reads, views."""

from __future__ import annotations

import os
import tempfile

import pytest

from mercato.sources.csv import ingest_csv, load_csv_table
from mercato.sources.tables import Tables, read_table


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = os.path.join(folder, "extract.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_csv_is_read_by_position_with_a_byte_order_mark(spark):
    # Made-up translation extract: header names differ from the columns; quoted comma; empty name.
    path = _write('\ufeffproduct_category_name,product_category_name_english\nbeleza,beauty\n"a,b",x\nsem_nome,')
    rows = sorted(tuple(r) for r in ingest_csv(spark, path, "prod_catg_nm_eng").collect())
    assert rows == [("a,b", "x"), ("beleza", "beauty"), ("sem_nome", None)]


@pytest.mark.parametrize("bad_line", ["too,many,fields", "alone"])
def test_malformed_line_fails_the_load(spark, bad_line):
    path = _write(f"product_category_name,product_category_name_english\nok,fine\n{bad_line}")
    with pytest.raises(Exception):
        load_csv_table(spark, path, "prod_catg_nm_eng", tempfile.mkdtemp(prefix="csv-out-", dir="/tmp"))


def test_typed_read_and_views(spark, sf01):
    orders = read_table(spark, sf01, "purchase_orders")
    assert dict(orders.dtypes)["order_purchase_ts"] == "timestamp_ntz"
    Tables.read(spark, sf01).register_views(prefix="mk_")
    assert spark.sql("SELECT count(*) FROM mk_purchase_orders").first()[0] == orders.count()


def test_unknown_table_is_refused(spark, sf01):
    with pytest.raises(KeyError):
        read_table(spark, sf01, "orders_v2")


def test_reports_run_over_csv_extracts(spark):
    import csv
    import io

    import fixture
    from mercato.plans import revenue
    from mercato.schema import SCHEMAS

    folder = tempfile.mkdtemp(prefix="csv-tables-", dir="/tmp")
    for name, text in fixture.CSV.items():
        records = list(csv.DictReader(io.StringIO(text)))
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow([f.name for f in SCHEMAS[name]])
        for record in records:
            writer.writerow([record.get(f.name) or "" for f in SCHEMAS[name]])
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write(out.getvalue())
    from_csv = revenue.monthly_revenue_growth(Tables.read_csv(spark, folder))
    from_frames = revenue.monthly_revenue_growth(fixture.tables(spark))
    key = ["order_year", "order_month"]
    assert [tuple(r) for r in from_csv.orderBy(*key).collect()] == [tuple(r) for r in from_frames.orderBy(*key).collect()]


def test_report_parameters_go_by_name(spark, sf01):
    from mercato.plans import products

    t = Tables.read(spark, sf01)
    assert products.top_categories(t, n=3).count() == 3
    with pytest.raises(TypeError):
        products.top_categories(t, 3)
