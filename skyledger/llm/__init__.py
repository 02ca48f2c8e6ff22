"""Preparation of text corpora for language-model training: cleaning, deduplication and mixing.

Nothing else in the library depends on this package.
"""
