"""Prepare a text corpus for training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. ``queries`` applies each operator to a
directory of corpus tables.
"""
