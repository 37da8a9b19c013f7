"""Operators and jobs for preparing language-model training text.

Each operator takes DataFrames and returns a DataFrame. ``jobs`` applies them to whole tables.
"""
