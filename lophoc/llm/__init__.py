"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: it takes DataFrames with the columns it names,
ignores all others, and returns a DataFrame.  Beside it stands a function of
(spark, folder) that applies it to the tables of that folder.
"""
