"""Medallion pipelines and analytics for marketplace and store sales data, on Spark DataFrames."""
