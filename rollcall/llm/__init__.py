"""Operators that prepare text corpora for language-model training.

Each module holds one operator: functions from DataFrames to DataFrames with
their own parameters, and a thin ``(spark, base_dir)`` job over the corpus
tables. Nothing else in the library imports this package.
"""
