"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame,
and below it the job that applies the operator to a folder of tables.
"""
