"""Preparing text for language-model training: filters, deduplication, archives, search and packing.

Each module holds one operator on DataFrames; ``jobs`` applies them to stored
tables. The rest of the library does not depend on this package.
"""
