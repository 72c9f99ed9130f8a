"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of documents; ``queries`` applies
them with their production settings to the ``documents`` table of a folder.
"""
