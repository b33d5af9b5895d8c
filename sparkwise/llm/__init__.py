"""Training-data preparation for language models: filters, deduplication, scoring, search, mixing and packing.

``jobs`` has one function per job, taking ``(spark, data_dir)``; the other
modules hold the operators, which take and return DataFrames.
"""
