"""Operators for preparing text training data: filtering, deduplication, mixing and tokenising.

Each module holds one operator on DataFrames and the job that applies it to a
table of documents or pages. Numeric work runs in tasks on Arrow batches; Spark
partitions, shuffles and aggregates the data.
"""
