"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and sharding.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column. Operators that add
columns overwrite existing columns of the same name and preserve all others. ``queries`` applies each operator to a
data directory. Nothing else in the library depends on this package.
"""
