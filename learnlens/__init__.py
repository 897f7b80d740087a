"""Spark-native analytics for an online video-course platform.

Course engagement scoring, keyword extraction, log and exam reports, table
profiling, windowed stream counts and leaderboards, and the regression,
classification, clustering and recommendation models built on them. Every
job is a plain function from DataFrames to DataFrames that Spark plans and
runs; the ``plans`` modules bind those functions to stored tables.
"""

__version__ = "0.1.0"
