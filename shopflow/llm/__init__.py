"""Preparation of language-model training data: deduplication, filtering, tokenising, packing.

Every operator takes and returns DataFrames and names its columns by arguments. Nothing
else in the library imports this package.
"""
