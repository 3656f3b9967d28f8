"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator as functions on DataFrames; ``queries`` applies them to the corpus tables.
"""
