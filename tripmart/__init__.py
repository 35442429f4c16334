"""tripmart: monthly taxi-trip analytics on Spark.

Loads landed trip files, a zone lookup and hourly weather payloads into a
month-partitioned Parquet warehouse, stages and validates every raw row,
builds a deduplicated trip fact with calendar, zone, payment and weather
dimensions, checks the result with declarative data-quality rules and
answers questions about demand, revenue, tipping and the effect of weather.

Every transformation is a plain ``DataFrame -> DataFrame`` function built
from Spark's built-in expressions, so Catalyst can prune, push down and
plan it. Only :mod:`tripmart.plans` writes data.
"""

__version__ = "0.1.0"
