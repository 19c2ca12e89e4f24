"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Spark partitions and shuffles them; per-document processing
runs in NumPy on Arrow batches of bounded size. Nothing else in dayshelf depends on this package.
"""
