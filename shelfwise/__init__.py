"""shelfwise: retail store and product performance analytics on Spark.

Operators are functions from DataFrames to DataFrames built from Spark SQL
expressions, so Catalyst plans them and they scale with the cluster.
"""

__version__ = "0.1.0"
