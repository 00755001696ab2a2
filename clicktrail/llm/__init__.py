"""Preparation of text corpora for training language models.

Each module holds one operation on Spark tables.  Nothing else in the
library imports this package, so it can be left out of an installation.
"""
