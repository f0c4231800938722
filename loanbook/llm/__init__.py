"""Preparing text corpora for language-model training, as Spark jobs over a table of documents.

Each module holds one operation; `queries` applies them with production
parameters to a folder of tables.
"""
