"""Preparation of text corpora: cleaning, classifying, de-duplicating, formatting and packing.

Each module is one operator over a table of texts; ``jobs`` applies them to
the tables of a corpus folder.  Operators read only the id and text columns
they are given, so other columns of the input never clash with results.
"""
