"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of documents (``doc_id``, ``text``
and whatever else the table carries); ``jobs`` holds the ready-made runs over a
folder of tables. Nothing else in the package imports this one.
"""
