"""Preparation of language-model training data: filters, deduplication, mixing, formatting.

Every module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a folder.
"""
