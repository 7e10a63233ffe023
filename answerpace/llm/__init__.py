"""Text corpus preparation for language-model training: filtering, deduplication and packing.

The operators read documents from the ``doc_id`` (integer) and ``text`` columns. Both may contain
duplicates or nulls, and other columns may have any names. The rest of the library does not
depend on this package.
"""
