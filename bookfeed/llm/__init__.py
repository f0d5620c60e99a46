"""Operators that prepare a text corpus and its embeddings for training language models.

Documents must have ``doc_id`` and ``text`` columns, and embeddings ``vec_id``, ``embedding`` and ``label``. Other
columns are never read, so they can't cause name collisions. The README in this folder describes each operator.
"""
