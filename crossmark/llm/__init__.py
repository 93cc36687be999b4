"""Operators for preparing text corpora: deduplication, filters, tokens, packing and search.

Every operator takes DataFrames and returns DataFrames. ``queries`` applies each
one, with production parameters, to the stored tables of a folder.
"""
