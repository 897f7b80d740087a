"""Operators that prepare a text corpus for training language models.

Nothing outside this package imports it; it needs only Spark, NumPy and PyArrow
besides the tokenizers library for token files.
"""
