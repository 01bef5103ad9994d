"""Experiment tracking backed by Spark tables of runs, parameters, metrics and models."""
