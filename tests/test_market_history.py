"""Day, month, address, word and basket reports on rows made up and worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

import fixture
from mercato.operators.calendar import fill_gaps
from mercato.plans import addresses, baskets, daily, reviews, sellers


def got(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def orders(*rows: str) -> str:
    names = "order_id,cust_id,order_sts,order_purchase_ts,order_dlvrd_cust_ts,order_estmt_dlvry_ts"
    return "\n".join([names, *rows])


def test_open_orders_follow_estimates_and_gaps(spark):
    t = fixture.tables(spark, purchase_orders=orders(
        "a,c1,delivered,2018-01-01 10:00:00,2018-01-05 09:00:00,2018-01-03 00:00:00",
        "b,c1,delivered,2018-01-02 10:00:00,2018-01-02 20:00:00,2018-01-01 00:00:00",
        "c,c1,delivered,2018-01-02 10:00:00,2018-01-04 20:00:00,",
        "d,c1,delivered,2018-01-09 10:00:00,2018-01-08 10:00:00,2018-01-09 00:00:00",
        "e,c1,shipped,2018-01-01 10:00:00,2018-01-05 09:00:00,2018-01-03 00:00:00",
        "f,c1,delivered,2018-01-07 10:00:00,2018-01-08 10:00:00,2017-12-01 00:00:00",
    ))
    assert got(daily.open_orders_by_day(t), "day") == [
        (day("2018-01-01"), 1, 0, 1, 0),
        (day("2018-01-02"), 2, 1, 2, 0),
        (day("2018-01-03"), 0, 0, 2, 1),
        (day("2018-01-04"), 0, 1, 1, 1),
        (day("2018-01-05"), 0, 1, 0, 0),
        (day("2018-01-06"), 0, 0, 0, 0),
        (day("2018-01-07"), 1, 0, 1, 1),
        (day("2018-01-08"), 0, 1, 0, 0),
    ]


def test_unusual_days_compare_with_the_28_days_before(spark):
    # Two orders on every even day of four weeks, none on odd days, then six at once, then none for a day.
    start, rows = dt.datetime(2018, 1, 1), []
    for k in range(0, 28, 2):
        rows += [f"o{k}{n},c1,delivered,{start + dt.timedelta(days=k)},," for n in "ab"]
    rows += [f"p{n},c1,delivered,{start + dt.timedelta(days=28)},," for n in range(6)]
    rows += [f"q,c1,delivered,{start + dt.timedelta(days=30)},,"]
    found = got(daily.unusual_sales_days(fixture.tables(spark, purchase_orders=orders(*rows))), "day")
    assert len(found) == 31 and [r[1] for r in found[:4]] == [2, 0, 2, 0]
    assert all(r[2] is None and r[3] is None for r in found[:28])
    spread = (28 / 27) ** 0.5
    assert found[28][1:] == (6, 1.0, pytest.approx(5 / spread))
    assert found[29][1:3] == (0, pytest.approx((28 - 2 + 6) / 28))


def test_equal_days_have_no_deviation(spark):
    rows = [f"o{k},c1,delivered,{dt.datetime(2018, 1, 1) + dt.timedelta(days=k)},," for k in range(29)]
    last = got(daily.unusual_sales_days(fixture.tables(spark, purchase_orders=orders(*rows))), "day")[-1]
    assert last == (day("2018-01-29"), 1, 1.0, None)


def test_sellers_come_go_and_return(spark):
    months = {"o1": "2018-01-31 10:00:00", "o2": "2018-02-01 00:00:00", "o3": "2018-04-10 00:00:00"}
    items = ["order_id,order_item_id,prod_id,seller_id,price", "o1,1,p,a,1", "o1,2,p,a,1", "o1,3,p,b,1", "o2,1,p,a,1",
             "o2,2,p,c,1", "o3,1,p,b,1", "o3,2,p,,1", "o3,3,p,c,1", "o3,4,p,d,1"]
    t = fixture.tables(
        spark, order_item="\n".join(items), purchase_orders=orders(*[f"{o},c1,delivered,{m},," for o, m in months.items()])
    )
    assert got(sellers.seller_activity_by_month(t), "sales_month") == [
        (day("2018-01-01"), 2, 2, 0, 0, 0),
        (day("2018-02-01"), 2, 1, 1, 0, 1),
        (day("2018-03-01"), 0, 0, 0, 0, 2),
        (day("2018-04-01"), 3, 1, 0, 2, 0),
    ]


def test_addresses_return_after_an_earlier_one_and_tie_on_time(spark):
    people = ["cust_id,cust_unique_id,cust_zip_cd,cust_city,cust_state", "c1,u,11111,x,SP", "c2,u,22222,x,SP",
              "c3,u,11111,y,SP", "c4,u,,x,SP", "c5,v,33333,x,RJ"]
    t = fixture.tables(spark, customers="\n".join(people), purchase_orders=orders(
        "a,c1,delivered,2018-01-01 10:00:00,,", "b,c3,canceled,2018-01-05 10:00:00,,",
        "d,c2,delivered,2018-01-05 12:00:00,,", "c,c1,delivered,2018-01-05 12:00:00,,",
        "e,c2,delivered,2018-01-06 10:00:00,,", "f,c4,delivered,2018-02-01 10:00:00,,",
        "g,c4,delivered,2018-02-02 10:00:00,,", "h,c1,delivered,2018-02-03 10:00:00,,",
        "i,c1,delivered,,,", "j,c5,shipped,2018-01-01 00:00:00,,",
    ))
    assert got(addresses.customer_address_history(t), "cust_unique_id", "stay") == [
        ("u", 1, "11111", "SP", ts("2018-01-01 10:00:00"), ts("2018-01-05 12:00:00"), 3),
        ("u", 2, "22222", "SP", ts("2018-01-05 12:00:00"), ts("2018-02-01 10:00:00"), 2),
        ("u", 3, None, "SP", ts("2018-02-01 10:00:00"), ts("2018-02-03 10:00:00"), 2),
        ("u", 4, "11111", "SP", ts("2018-02-03 10:00:00"), None, 1),
        ("v", 1, "33333", "RJ", ts("2018-01-01 00:00:00"), None, 1),
    ]


def test_location_takes_the_usual_spelling_and_the_middle_point(spark):
    samples = ["zip_cd,latitude,longitude,city,state", "1,-10.0,-40.0,São  Paulo,SP", "1,-10.0,-40.0,sao paulo ,SP",
               "1,-11.0,-41.0,Rio,RJ", "1,-13.0,-42.0,Rio,RJ", "1,,-1.0,Rio,SP", "1,-20.0,-49.0,SAO PAULO,",
               "2,,,,", "3,-5.0,-6.0,b,Z", "3,-6.0,-7.0,a,Y"]
    t = fixture.tables(
        spark, geolocation="\n".join(samples), customers="cust_id,cust_unique_id,cust_zip_cd,cust_city\nc,u,4,Böblingen",
        seller="seller_id,seller_zip_cd\ns,5",
    )
    assert got(addresses.location_dimension(t), "zip_cd") == [
        ("1", "rio", "SP", -12.0, -41.5),
        ("2", None, None, None, None),
        ("3", "a", "Y", -5.5, -6.5),
        ("4", "boblingen", None, None, None),
        ("5", None, None, None, None),
    ]


def test_words_keep_accents_and_count_once_a_review(spark):
    made_up = [("r1", "o1", "1", "Não! não", "NÃO, 2x ruim😀ruim"), ("r2", "o2", "5", None, "bom, nao; ruim"), ("r3", "o3", "9", "ruim", "")]
    df = spark.createDataFrame(made_up, "review_id string, order_id string, review_score string, review_cmt_title string, review_cmt_msg string")
    t = fixture.tables(spark).replace(order_review=df)
    assert got(reviews.low_review_words(t), "word") == [
        ("bom", 1, 0, D("0.00")),
        ("nao", 1, 0, D("0.00")),
        ("não", 1, 1, D("100.00")),
        ("ruim", 2, 1, D("50.00")),
        ("x", 1, 1, D("100.00")),
    ]


def test_pairs_of_supported_products(spark):
    items = ["order_id,order_item_id,prod_id", "o1,1,a", "o1,2,b", "o1,3,a", "o1,4,c", "o2,1,b", "o2,2,a", "o3,1,a", "o3,2,", "o4,1,b", "o6,1,a", "o6,2,b"]
    t = fixture.tables(spark, order_item="\n".join(items))
    assert got(baskets.product_pair_support(t, min_support=2), "prod_a") == [("a", "b", 2, 3, 3, pytest.approx(2 * 4 / 9))]
    assert got(baskets.product_pair_counts(t), "prod_a", "prod_b") == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]


def test_a_large_basket_meets_in_chunks(spark):
    rows = [("big", f"p{k:04d}") for k in range(730)] + [("small", "p0001"), ("small", "p0000"), ("one", "p0000")]
    pairs = baskets.pairs_in_baskets(spark.createDataFrame(rows, "order_id string, prod_id string"), "prod_id", chunk=50)
    assert pairs.count() == pairs.distinct().count() == 730 * 729 // 2 + 1
    assert pairs.where("a.prod_id >= b.prod_id").count() == 0


def test_filled_months(spark):
    df = spark.createDataFrame([(day("2018-01-01"), 3, "x"), (day("2018-04-01"), 4, "y")], "m date, n long, s string")
    assert got(fill_gaps(df, "m", "1 month"), "m") == [
        (day("2018-01-01"), 3, "x"), (day("2018-02-01"), 0, None), (day("2018-03-01"), 0, None), (day("2018-04-01"), 4, "y")
    ]
    assert fill_gaps(df.limit(0), "m", "1 month").count() == 0
