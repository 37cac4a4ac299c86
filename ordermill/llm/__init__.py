"""Text corpus preprocessing for language model training: deduplication, filtering, redaction and packing.

Document DataFrames have ``doc_id`` (long) and ``text`` columns. Operators read only the columns they reference, so
extra columns are allowed. Nothing else in the library depends on this package.
"""
