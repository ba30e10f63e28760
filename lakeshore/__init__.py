"""lakeshore: lakehouse ETL and analytics jobs written on stock PySpark.

The package turns raw shop, partner, device and pipeline data into clean
tables: it decodes message envelopes, cleans and reshapes nested records,
applies merges, updates and deletes to versioned Parquet tables, runs
incremental bronze/silver/gold pipelines with quality rules and change data
capture, analyses the pipelines' event log and produces redacted views.

Every job is a function from DataFrames (or input paths) to a DataFrame, so
Catalyst plans the whole thing; nothing is collected to the driver except
small metadata such as a table's version log.
"""

__version__ = "0.1.0"
