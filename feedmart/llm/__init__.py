"""Operators for preparing large text corpora: cleaning, de-duplication, scoring, encoding and packing.

Every operator takes and returns DataFrames.  Documents have at least `doc_id` (long) and `text`
(string); other columns are ignored unless an operator says that it keeps them.
"""
