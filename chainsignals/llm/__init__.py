"""Operators for preparing language-model training data, and the functions that run them over a corpus.

Nothing else in the library imports this package; it can be left out of an installation.
"""
