"""martkit: incremental star-schema data marts on Apache Spark.

The library loads delivered CSV sales files into a typed source table,
extracts new rows by a high-watermark into Parquet (bronze), derives the
reporting columns (silver), and keeps four Type 1 dimensions and a sales
fact table (gold) up to date.  Every step is a DataFrame operator, so the
same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
