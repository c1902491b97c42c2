"""Business reports and jobs, one function per report.

Every report takes a :class:`~mercato.sources.tables.Tables` value (or
``spark, folder``) and returns a lazy DataFrame; most modules also carry
the report's reference SQL as a ``*_SQL`` constant, used by the tests.

* :mod:`.revenue` - monthly revenue and growth, running totals, order revenue fact, revenue by state,
  order status summary
* :mod:`.customers` - new versus repeat buyers, repeat rates, lifetime value, profiles, RFM scores,
  cohorts, gaps between orders
* :mod:`.products` - category revenue, top categories, product ranking, revenue concentration and
  Pareto curve, top products per category, freight share, basket sizes
* :mod:`.delivery` - delivery time and punctuality, by state, month and lane; fulfilment stages;
  shipping-limit breaches
* :mod:`.payments` - payment methods, split payments, installments
* :mod:`.reviews` - scores against revenue and delivery, comment rates, response times
* :mod:`.sellers` - seller scorecard, multi-seller orders, seller revenue by month
* :mod:`.geo` - zip centroids and seller-to-customer distances
* :mod:`.approximate` - sketch-based distinct counts, quantiles and heavy hitters
* :mod:`.jobs` - typed load with quarantine, facts, audit report, report publishing
* :mod:`.models` - late-delivery and low-review classifiers, customer segments
"""
