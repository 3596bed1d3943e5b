"""emberline: fire-dispatch analytics on Spark.

Loads landed NYC and LA dispatch feeds, validates them, derives response
times, builds fact, dimension and bridge tables, and reports incident counts
by area and response time by time of day, in batch or as a stream.
"""

__version__ = "0.1.0"
