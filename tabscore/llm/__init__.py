"""Text preprocessing for language model training: reading, filtering, deduplication and packing.

Nothing else in the library imports this subpackage. ``queries`` applies each operator to a
directory of tables.
"""
