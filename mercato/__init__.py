"""mercato: marketplace analytics on Spark.

Typed loading, data-quality audits and business reports for an online
marketplace's orders, items, payments, reviews, customers, products and
sellers, written as DataFrame functions that run unchanged on a laptop or
a cluster.
"""

from mercato.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
__version__ = "0.1.0"
