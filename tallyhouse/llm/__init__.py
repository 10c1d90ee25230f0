"""Operators that prepare a corpus of documents for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``; some operators also read ``lang`` and
``source``. The rest of the library does not depend on this package.
"""
