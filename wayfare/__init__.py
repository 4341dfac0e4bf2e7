"""wayfare: passenger travel analytics on Apache Spark.

Every analysis is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, aggregates, joins and windows, so Catalyst plans it and
the work spreads over the cluster.  ``wayfare.jobs`` runs each analysis over a
folder of Parquet tables.
"""

__version__ = "0.1.0"
