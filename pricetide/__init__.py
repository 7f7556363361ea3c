"""pricetide: cloud compute price history analytics on Apache Spark.

The package turns landed price data (spot-market observations and their raw
response pages, a fetch ledger, price-list CSV files and parsed price-list
rows) into typed tables and reports. Every job is a function from DataFrames
to a DataFrame built from Spark's built-in expressions, so Catalyst can push
filters into the parquet scans, prune columns and pick join strategies.

Layout:
  sources/    readers for the stored tables and landed documents, sinks
  functions/  column expressions shared by the jobs (money rounding, row text
              hashing, strict decimal and timestamp readers, CSV tokenizing)
  operators/  the reports and cleaning steps, one module per subject
  plans/      multi-step jobs that write tables (spot sync, price-list sync)
  streaming/  Structured Streaming versions of the ingest and dedup jobs
"""

__version__ = "0.1.0"
