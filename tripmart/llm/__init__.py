"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns); :mod:`tripmart.llm.queries` applies them to the
tables of a folder.
"""
