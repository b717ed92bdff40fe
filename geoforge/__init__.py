"""geoforge: address enrichment and synthetic member data on Apache Spark.

The library resolves postal addresses to coordinates by joining them against a
gazetteer (or a cache of past provider answers, or a rate-limited provider),
reports what could not be resolved, and generates reproducible synthetic
members drawn from name and address pools.  Every operator takes and returns
Spark DataFrames, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
