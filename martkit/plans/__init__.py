"""The mart's jobs: silver, dimensions, fact, extracts, audits and reports.

Each job has a function of ``(spark, data_dir)`` that reads the input
tables from ``data_dir`` (one ``<name>.parquet`` per table) and returns its
result as a DataFrame; jobs that write tables do so under the session's
shared folder first and return what they wrote.
"""
