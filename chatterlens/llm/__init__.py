"""Operators that prepare text collections for language-model training.

Each module holds one operator that works on DataFrames of any origin; ``jobs``
applies them to the tables of a folder.
"""
