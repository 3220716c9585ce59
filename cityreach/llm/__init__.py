"""Operators for preparing text corpora: deduplication, filtering, scanning, tokenising and chat threads.

Every operator takes and returns DataFrames. Those that need per-text work that Spark has no
expression for run it in Arrow batches inside tasks; grouping, joining and counting stay in Spark.
"""
