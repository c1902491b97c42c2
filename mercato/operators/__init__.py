"""Reusable DataFrame operators.

* :mod:`.transforms` - the analysed populations and shared facts (delivered orders, order revenue,
  person resolution, New/Repeat figures, delivered and categorised items, delivery tags)
* :mod:`.ranking` - exact global row numbers without a single-partition window, top-k per group,
  sorting of small bounded results
* :mod:`.quality` - data-quality audits, value checks of text extracts and the row quarantine
"""
