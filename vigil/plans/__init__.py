"""The jobs: each is a function of (SparkSession, data folder) returning a DataFrame."""
