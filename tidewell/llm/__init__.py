"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame that
takes column names and parameters.  ``jobs`` applies them to a folder of
tables.
"""
