"""Operators that turn raw text tables into training data for language models.

Each module holds one operator on DataFrames; ``queries`` holds the named jobs built from them.
Nothing else in the library imports this package.
"""
