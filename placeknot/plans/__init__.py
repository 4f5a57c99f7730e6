"""Batch jobs. Each takes a SparkSession and an input directory, and returns its main result as a DataFrame."""
