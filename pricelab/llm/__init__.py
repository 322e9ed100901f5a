"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the tables of a folder.  Documents have ``doc_id`` and
``text``; other columns are ignored, so any extra columns may be present.
"""
