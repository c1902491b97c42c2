"""Declared schema of the nine marketplace tables.

Everything the loaders and audits need to know about the raw tables lives
here as data: column names and Spark types, primary keys, not-null columns,
declared text widths and the foreign-key links.  Money is exact decimal,
timestamps carry no zone (``timestamp_ntz``) and identifiers stay strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
TS = T.TimestampNTZType()
MONEY_ITEM = T.DecimalType(6, 2)
MONEY_PAYMENT = T.DecimalType(10, 2)
COORD = T.DecimalType(18, 14)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "geolocation": _struct(
        ("zip_cd", S), ("latitude", COORD), ("longitude", COORD), ("city", S), ("state", S)
    ),
    "prod_catg_nm_eng": _struct(("prod_catg_nm", S), ("prod_catg_nm_eng", S)),
    "products": _struct(
        ("prod_id", S),
        ("prod_catg_nm", S),
        ("prod_nm_len", I),
        ("prod_desc_len", I),
        ("prod_photo_qty", I),
        ("prod_weight_gm", I),
        ("prod_len_cm", I),
        ("prod_height_cm", I),
        ("prod_width_cm", I),
    ),
    "customers": _struct(
        ("cust_id", S), ("cust_unique_id", S), ("cust_zip_cd", S), ("cust_city", S), ("cust_state", S)
    ),
    "seller": _struct(("seller_id", S), ("seller_zip_cd", S), ("seller_city", S), ("seller_state", S)),
    "purchase_orders": _struct(
        ("order_id", S),
        ("cust_id", S),
        ("order_sts", S),
        ("order_purchase_ts", TS),
        ("order_approved_ts", TS),
        ("order_dlvrd_carrier_ts", TS),
        ("order_dlvrd_cust_ts", TS),
        ("order_estmt_dlvry_ts", TS),
    ),
    "order_item": _struct(
        ("order_id", S),
        ("order_item_id", I),
        ("prod_id", S),
        ("seller_id", S),
        ("shipping_limit_ts", TS),
        ("price", MONEY_ITEM),
        ("freight_val", MONEY_ITEM),
    ),
    "order_payment": _struct(
        ("order_id", S),
        ("payment_seq_no", I),
        ("payment_type", S),
        ("payment_installmnt_no", I),
        ("payment_val", MONEY_PAYMENT),
    ),
    "order_review": _struct(
        ("review_id", S),
        ("order_id", S),
        ("review_score", S),
        ("review_cmt_title", S),
        ("review_cmt_msg", S),
        ("review_creation_ts", TS),
        ("review_answer_ts", TS),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Primary keys in declaration order; geolocation has none.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "purchase_orders": ("order_id",),
    "customers": ("cust_id",),
    "seller": ("seller_id",),
    "products": ("prod_id",),
    "prod_catg_nm_eng": ("prod_catg_nm",),
    "order_item": ("order_id", "order_item_id"),
    "order_payment": ("order_id", "payment_seq_no"),
    "order_review": ("review_id", "order_id"),
}

# Columns declared NOT NULL or implied by a primary key, per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "geolocation": ("zip_cd",),
    "prod_catg_nm_eng": ("prod_catg_nm",),
    "products": ("prod_id",),
    "customers": ("cust_id", "cust_unique_id"),
    "seller": ("seller_id",),
    "purchase_orders": ("order_id", "cust_id"),
    "order_item": ("order_id", "order_item_id"),
    "order_payment": ("order_id", "payment_seq_no"),
    "order_review": ("review_id", "order_id"),
}

# Declared character limits of every text column (varchar(n) / char(n)).
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "purchase_orders": {"order_id": 32, "cust_id": 32, "order_sts": 20},
    "customers": {
        "cust_id": 32,
        "cust_unique_id": 32,
        "cust_zip_cd": 5,
        "cust_city": 32,
        "cust_state": 2,
    },
    "seller": {"seller_id": 32, "seller_zip_cd": 5, "seller_city": 50, "seller_state": 2},
    "products": {"prod_id": 32, "prod_catg_nm": 50},
    "prod_catg_nm_eng": {"prod_catg_nm": 50, "prod_catg_nm_eng": 50},
    "order_item": {"order_id": 32, "prod_id": 32, "seller_id": 32},
    "order_payment": {"order_id": 32, "payment_type": 15},
    "order_review": {
        "review_id": 32,
        "order_id": 32,
        "review_score": 1,
        "review_cmt_title": 50,
        "review_cmt_msg": 250,
    },
    "geolocation": {"zip_cd": 5, "city": 50, "state": 2},
}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("purchase_orders", "cust_id", "customers", "cust_id"),
    ("order_item", "order_id", "purchase_orders", "order_id"),
    ("order_item", "prod_id", "products", "prod_id"),
    ("order_item", "seller_id", "seller", "seller_id"),
    ("order_payment", "order_id", "purchase_orders", "order_id"),
    ("order_review", "order_id", "purchase_orders", "order_id"),
)

# Unenforced links checked by the soft-reference audit: (link, child, column, parent, column).
SOFT_REFERENCES: tuple[tuple[str, str, str, str, str], ...] = (
    ("product_category", "products", "prod_catg_nm", "prod_catg_nm_eng", "prod_catg_nm"),
    ("customer_zip", "customers", "cust_zip_cd", "geolocation", "zip_cd"),
    ("seller_zip", "seller", "seller_zip_cd", "geolocation", "zip_cd"),
)

DELIVERED = "delivered"
VALID_SCORES = ("1", "2", "3", "4", "5")
