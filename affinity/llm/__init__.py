"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents or vectors;
``queries`` applies them to the tables of a data folder.
"""
