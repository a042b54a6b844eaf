"""aerostat: flight-operations analytics on Apache Spark.

Schedule, weather, position, airline and prediction-request feeds are read
as DataFrames, folded into keyed flight state, and reported on with plain
Spark SQL expressions, Spark ML and Structured Streaming.
"""

__all__ = ["schemas"]
