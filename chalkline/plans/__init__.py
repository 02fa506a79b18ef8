"""Analyses, organized into one package per subject area.

In each package, `jobs` contains the entry points that take a SparkSession and a data directory,
the other modules contain the underlying DataFrame transformations, and `sql` provides
independent reference implementations for the tests.
"""
