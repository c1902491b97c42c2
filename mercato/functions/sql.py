"""Text helpers for the reference SQL that tests run in DuckDB.

DuckDB divides decimals in doubles, so ``round(a / b, 2)`` can land on the
wrong side of a ``.xx5`` boundary.  :func:`sql_ratio` writes the same
exact, half-away-from-zero ratio as :func:`mercato.functions.expressions.ratio`
with whole-number arithmetic instead.
"""

from __future__ import annotations


def sql_ratio(num: str, den: str, factor: int = 1, scale: int = 2) -> str:
    """DuckDB text for ``round_half_away(num * factor / den, scale)``; NULL when den is 0."""
    n = f"(CAST(({num}) * 1000000 AS HUGEINT) * {factor * 10**scale})"
    d = f"CAST(({den}) * 1000000 AS HUGEINT)"
    unit = f"{10 ** -scale:.{scale}f}" if scale else "1"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST(sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) * {unit} "
        f"AS DECIMAL(38,{scale})) END)"
    )


def sql_month_start(ts: str) -> str:
    return f"CAST(date_trunc('month', {ts}) AS TIMESTAMP)"


def sql_valid_score(score: str) -> str:
    return f"coalesce({score} IN ('1','2','3','4','5'), false)"


# Paid delivered orders with their revenue; shared opening of many reference queries.
ORDER_REVENUE_CTE = """
dpay AS (SELECT DISTINCT * FROM order_payment),
orev AS (
  SELECT o.order_id, o.cust_id, o.order_purchase_ts,
         count(*) AS payments,
         sum(p.payment_val) AS order_revenue,
         max(p.payment_installmnt_no) AS max_installments
  FROM purchase_orders o JOIN dpay p ON p.order_id = o.order_id
  WHERE o.order_sts = 'delivered'
  GROUP BY o.order_id, o.cust_id, o.order_purchase_ts
)"""
