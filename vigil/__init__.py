"""vigil: login-risk scoring and stream analytics on Spark DataFrames.

Every job is a function of DataFrames (or of a SparkSession and a folder of
Parquet tables) that returns a DataFrame, so Catalyst plans the whole job.
"""

__all__ = ["session"]
