"""Preparation of text corpora for language-model training.

Each module holds one operator as a function of DataFrames; ``jobs`` applies
them to a folder's tables.  Nothing outside this subpackage imports it.
"""
