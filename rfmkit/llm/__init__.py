"""Preparing text corpora for language-model training.

One module per operator, each a function from DataFrames to a DataFrame:
token counts, toxicity and quality classifiers, line and near-duplicate
removal, repeated-passage removal, nearest neighbours, benchmark
decontamination, source mixing and secret scanning.  ``queries`` applies them
to a folder holding ``documents``, ``labels``, ``benchmark`` and
``embeddings`` Parquet tables.
"""
