"""Operators that prepare a corpus of documents for training language models.

The rest of the library does not depend on this package.
"""
