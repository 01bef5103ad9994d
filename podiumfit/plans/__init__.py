"""Predefined jobs for the race, house-price and tracking tables.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write data
take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
