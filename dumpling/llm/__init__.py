"""Operators for preparing language-model training data at scale.

Each module holds one operator over a documents, pages or embeddings table;
``jobs`` applies them to the tables of a data folder.
"""
