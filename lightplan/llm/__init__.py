"""Operators that prepare web text, pages and embeddings as training data.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to whole tables. Nothing outside this package
imports it.
"""
