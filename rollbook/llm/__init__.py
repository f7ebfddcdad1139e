"""Operators that turn a text corpus into training data for language models.

Each operator takes DataFrames and is defined in its own module. ``queries`` applies them to the
tables in a data directory. Nothing else in the library imports this package.
"""
