"""Operators that prepare text corpora for language-model training.

Each module is one operator. Nothing else in the library imports this package.
"""
