"""Distributed hypothesis tests and histograms, computed for many groups in one query plan.

Each test takes a *samples* DataFrame with the ``by`` columns that identify a comparison, a boolean
``treated`` and a numeric ``value``. Null values are ignored, but their group is still reported.
"""
