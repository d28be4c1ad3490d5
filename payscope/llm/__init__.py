"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, and a report built
from it. Nothing outside this package imports it.
"""
