"""Preparation of text corpora for language-model training.

Each module holds one operator and a job that applies it to the stored tables.
Nothing else in the library depends on this subpackage.
"""
