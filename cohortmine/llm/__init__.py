"""Preparation of text corpora for training language models.

Each module holds one job over a table of documents (or web pages).  Operators
take and return DataFrames; a ``run_*(spark, tables_dir)`` function beside each
one applies it to the stored tables with production settings.
"""
