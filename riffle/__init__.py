"""riffle: listening-data KPIs on Apache Spark.

Reads a user table and a track catalogue (from a database or Parquet), play
events (from CSV objects or an already merged play log), profiles and gates
their quality, cleans them, computes per-genre and hour-of-day KPIs, and
publishes the results to files or a warehouse, as a batch job, a daily
refresh, or a Structured Streaming query.
"""

__version__ = "0.1.0"
