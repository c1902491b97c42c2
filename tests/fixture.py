"""A hand-sized marketplace: eight orders, each there to exercise one rule.

All values are made up for the tests.  Empty CSV fields are nulls.

o1  split payment (card + two vouchers); two reviews; 5 calendar days, 4 elapsed
o2  repeat in the same month as the person's first order; late on the estimate's day
o3  last second of the year; delivered exactly at the estimate
o4  unpaid first order; no estimate; null freight
o5  New among paid orders but Repeat among all delivered; no delivery time; 0 installments
o6  cancelled, which leaves February empty
o7, o8  tied first orders sharing one review; o7 is overpaid; o8 has null product and installments
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession

from mercato.schema import SCHEMAS
from mercato.sources.tables import Tables

CSV = {
    "purchase_orders": """order_id,cust_id,order_sts,order_purchase_ts,order_dlvrd_cust_ts,order_estmt_dlvry_ts
o1,c1,delivered,2017-12-05 23:00:00,2017-12-10 01:00:00,2017-12-15 00:00:00
o2,c2,delivered,2017-12-20 10:00:00,2017-12-30 09:00:00,2017-12-30 00:00:00
o3,c3,delivered,2017-12-31 23:59:59,2018-01-08 00:00:00,2018-01-08 00:00:00
o4,c4,delivered,2017-12-10 08:00:00,2017-12-14 12:00:00,
o5,c5,delivered,2018-01-15 12:00:00,,2018-01-30 00:00:00
o6,c6,canceled,2018-02-01 09:00:00,,2018-02-20 00:00:00
o7,c7,delivered,2018-03-03 10:00:00,2018-03-25 15:00:00,2018-03-20 00:00:00
o8,c8,delivered,2018-03-03 10:00:00,2018-03-09 11:00:00,2018-03-20 00:00:00""",
    "customers": """cust_id,cust_unique_id
c1,u1
c2,u1
c3,u2
c4,u3
c5,u3
c6,u4
c7,u4
c8,u4""",
    "order_payment": """order_id,payment_seq_no,payment_type,payment_installmnt_no,payment_val
o1,1,credit_card,3,80.00
o1,2,voucher,1,10.00
o1,3,voucher,1,20.00
o2,1,debit_card,1,50.00
o3,1,credit_card,1,40.01
o5,1,credit_card,0,100.00
o6,1,credit_card,2,999.00
o7,1,credit_card,10,300.00
o8,1,voucher,,25.00""",
    "order_item": """order_id,order_item_id,prod_id,seller_id,price,freight_val
o1,1,p1,s1,50.00,5.00
o1,2,p1,s1,50.00,5.00
o2,1,p2,s1,45.00,5.00
o3,1,p2,s1,35.01,5.00
o4,1,p1,s1,20.00,
o5,1,p3,s1,90.00,10.00
o6,1,p1,s1,990.00,9.00
o7,1,p4,s1,270.00,20.00
o8,1,,s1,20.00,5.00""",
    "products": """prod_id,prod_catg_nm
p1,cat_a
p2,cat_b
p3,
p4,cat_a""",
    "prod_catg_nm_eng": """prod_catg_nm,prod_catg_nm_eng
cat_a,alpha
cat_z,zeta""",
    "order_review": """review_id,order_id,review_score
r1,o1,5
r2,o1,5
r3,o2,2
r4,o4,4
r5,o5,3
r6,o7,1
r6,o8,1
r7,o6,1""",
    "seller": """seller_id
s1""",
}


def frame(spark: SparkSession, table: str, text: str) -> DataFrame:
    """A DataFrame with the table's declared columns; columns absent from ``text`` are null."""
    reader = csv.DictReader(io.StringIO(text))
    names = [f.name for f in SCHEMAS[table]]
    rows = [tuple((r.get(n) or None) for n in names) for r in reader]
    strings = ", ".join(f"{n} string" for n in names)
    return spark.createDataFrame(rows, strings)


def rows(table: str) -> list[dict]:
    return list(csv.DictReader(io.StringIO(CSV[table])))


def to_csv(records: list[dict]) -> str:
    out = io.StringIO()
    writer = csv.DictWriter(out, fieldnames=list(records[0]), lineterminator="\n")
    writer.writeheader()
    writer.writerows(records)
    return out.getvalue().strip()


def tables(spark: SparkSession, **overrides: str) -> Tables:
    """The fixture as ``Tables``; ``overrides`` replace a table's CSV text."""
    texts = {**CSV, **overrides}
    return Tables.of(spark, {name: frame(spark, name, text) for name, text in texts.items()})
