"""Operators that turn a raw text corpus into training data for language models.

Each operator takes and returns DataFrames. Unless documented otherwise, it returns one row per
input row, including duplicates, and appends its output columns. An input column with the same name
as an output column is overwritten; all others pass through unchanged. Invalid UTF-8 bytes in text
are decoded as U+FFFD.
"""
