"""Operators that prepare text corpora for language-model training.

Each module holds one operator over tables of documents (or chat turns), with
its own interface; ``jobs`` applies them to the tables of a data folder.
"""
