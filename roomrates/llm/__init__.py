"""Preparing text corpora for language-model training: duplicates, quality, secrets, licences, packing.

Every operator takes DataFrames and plain parameters and returns a DataFrame holding only its own
columns, so extra input columns never clash. ``queries`` applies each operator to a data folder.
"""
