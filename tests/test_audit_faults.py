"""Each audit finds the fault seeded into the fixture, and nothing on the clean fixture."""

from __future__ import annotations

from decimal import Decimal as D

import fixture
from mercato.operators import quality


def as_dict(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_clean_fixture(spark):
    t = fixture.tables(spark)
    assert set(as_dict(quality.audit_not_null(t), ["table_name", "column_name"], "violations").values()) == {0}
    pk = quality.audit_primary_keys(t).collect()
    assert len(pk) == 8 and all(r.duplicate_keys == 0 and r.excess_rows == 0 for r in pk)
    fk = quality.audit_foreign_keys(t).collect()
    assert len(fk) == 6 and all(r.orphan_rows == 0 for r in fk)
    assert len(quality.audit_column_types(t).collect()) == 29
    soft = {(r.link, r.value) for r in quality.audit_soft_references(t).collect()}
    assert ("product_category", "cat_b") in soft
    totals = {r.order_id: r.difference for r in quality.audit_payment_totals(t).collect()}
    assert totals["o7"] == D("10.00")
    assert all(r.is_valid for r in quality.audit_review_scores(t).collect())


def test_null_person_is_a_not_null_violation(spark):
    text = fixture.CSV["customers"].replace("c3,u2", "c3,")
    found = as_dict(quality.audit_not_null(fixture.tables(spark, customers=text)), ["table_name", "column_name"], "violations")
    assert found[("customers", "cust_unique_id")] == 1


def test_repeated_payment_row_is_one_duplicate_key(spark):
    text = fixture.CSV["order_payment"] + "\no2,1,debit_card,1,50.00"
    found = {r.table_name: r for r in quality.audit_primary_keys(fixture.tables(spark, order_payment=text)).collect()}
    assert (found["order_payment"].duplicate_keys, found["order_payment"].excess_rows) == (1, 1)


def test_orphan_item_is_found_but_null_product_is_not(spark):
    text = fixture.CSV["order_item"] + "\no99,1,p1,s1,1.00,1.00"
    found = as_dict(
        quality.audit_foreign_keys(fixture.tables(spark, order_item=text)), ["child_table", "child_column"], "orphan_rows"
    )
    assert found[("order_item", "order_id")] == 1
    assert found[("order_item", "prod_id")] == 0


def test_over_long_values_are_counted(spark):
    text = (
        "cust_id,cust_unique_id,cust_zip_cd,cust_city,cust_state\n"
        "c1,u1,01001,sao paulo,SP\n"
        "c9,u9,123456,a city name that is far longer than thirty-two characters,SPX"
    )
    found = as_dict(quality.audit_column_types(fixture.tables(spark, customers=text)), ["table_name", "column_name"], "violations")
    assert found[("customers", "cust_zip_cd")] == 1
    assert found[("customers", "cust_city")] == 1
    assert found[("customers", "cust_state")] == 1


def test_zip_with_two_points_keeps_leading_zero(spark):
    geo = "zip_cd,latitude,longitude\n01001,-23.5,-46.6\n01001,-23.6,-46.7\n01001,-23.6,-46.7\n02002,-1,-1"
    rows = quality.audit_zip_duplicates(fixture.tables(spark, geolocation=geo)).collect()
    assert [(r.zip_cd, r.rows, r.distinct_points) for r in rows] == [("01001", 3, 2)]


def test_junk_scores_are_invalid(spark):
    text = fixture.CSV["order_review"] + "\nr8,o3,7\nr9,o3,x\nr10,o3, "
    found = as_dict(quality.audit_review_scores(fixture.tables(spark, order_review=text)), ["review_score"], "is_valid")
    assert found[("7",)] is False and found[("x",)] is False and found[(" ",)] is False
    assert found[("5",)] is True


def test_quarantine_lists_each_reason_once(spark):
    items = fixture.CSV["order_item"] + "\no1,1,p1,s1,50.00,5.00\no9,1,,,,"
    reviews = fixture.CSV["order_review"] + "\nr9,o3,x"
    t = fixture.tables(spark, order_item=items, order_review=reviews)
    found = sorted(tuple(r) for r in quality.quarantine_invalid_rows(t).collect())
    assert ("order_item", "o9", "1", "null_price") in found
    assert ("order_item", "o9", "1", "null_seller") in found
    assert ("order_item", "o4", "1", "null_freight") in found
    assert ("order_payment", "o8", "1", "bad_installments") in found
    assert ("order_review", "r9", "o3", "bad_score") in found
    assert len(found) == len(set(found))


def test_raw_values_that_do_not_fit_their_type(spark):
    # Made-up raw extract: an overflowing price, a non-number and an unreadable timestamp.
    raw = spark.createDataFrame(
        [
            ("o1", "1", "p1", "s1", "2018-01-01 10:00:00", "10000.00", "5.00"),
            ("o2", "x", "p1", "s1", "soon", "12.50", "5.00"),
            ("o3", "1", "p1", "s1", None, "1.00", None),
        ],
        "order_id string, order_item_id string, prod_id string, seller_id string, "
        "shipping_limit_ts string, price string, freight_val string",
    )
    found = {r.column_name: (r.declared_type, r.violations) for r in quality.audit_raw_values(raw, "order_item").collect()}
    assert found == {
        "order_item_id": ("int", 1),
        "shipping_limit_ts": ("timestamp_ntz", 1),
        "price": ("decimal(6,2)", 1),
        "freight_val": ("decimal(6,2)", 0),
    }


def test_typed_tables_round_trip_through_text(spark, sf01):
    from mercato.sources.tables import Tables

    t = Tables.read(spark, sf01)
    for table in ("purchase_orders", "order_item", "order_payment", "geolocation"):
        found = quality.audit_raw_values(quality.raw_strings(t[table]), table).collect()
        assert all(r.violations == 0 for r in found), table
