"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrame to DataFrame with its
parameters as arguments, and a job that applies it to a folder of tables.
"""
