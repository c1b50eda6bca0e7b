"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents or web pages; ``queries`` applies
them to whole tables with production parameters.
"""
