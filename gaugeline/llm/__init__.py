"""Text preprocessing for language model training: filtering, deduplication, mixing, sharding and token files.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. They select only the
columns they need, so extra columns never cause name collisions. Nothing else in the library depends on this package.
"""
