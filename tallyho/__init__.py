"""tallyho: DataFrame jobs for ratings, people, spend, weather, text, graph,
log-stream and model analytics on Apache Spark.

Every job is a plain function from DataFrames (or from a folder of Parquet
tables) to a DataFrame, so Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
