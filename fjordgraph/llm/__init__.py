"""Preparing text for language-model training: filtering, de-duplication, mixing, packing and storage.

Every module works on a DataFrame of documents (``doc_id``, ``text`` and any other columns) and returns
a DataFrame. ``queries`` applies each operator to a folder of Parquet tables.
"""
