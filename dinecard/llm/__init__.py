"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) or a ``pages`` table (``page_id``, ``url``,
``html``).  Nothing outside this package imports it.
"""
