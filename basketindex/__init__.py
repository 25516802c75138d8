"""basketindex: retail price indices (Laspeyres, Paasche, Fisher) on Spark.

The package cleans raw retail feeds (categories, dated product snapshots and
daily price files) into typed tables and computes price indices against a
base date, overall and per category, as ordinary DataFrame plans.
"""

__version__ = "0.1.0"
