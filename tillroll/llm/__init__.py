"""Preparing text corpora for language-model training: filters, deduplication, scoring, packing.

Each module holds one operator. The operators take DataFrames and return DataFrames; the ``run_*``
functions apply them to the tables stored under a root folder.
"""
