"""Operators that turn raw web text into training data for language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of one data folder.
"""
