"""Lasso, ridge and elastic-net regression.

The row count, means and covariances are sufficient statistics for a least-squares problem. Spark
aggregates them once per subset (:mod:`.sums`), and any number of penalties, folds and feature sets
can then be fitted and scored without rescanning the data.
"""
