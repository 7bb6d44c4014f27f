"""Preparation of text corpora for training language models, as Spark jobs.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` applies them
to the tables of one folder.
"""
