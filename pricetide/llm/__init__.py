"""Preparation of text collections for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a folder. Nothing outside this subpackage imports it.
"""
