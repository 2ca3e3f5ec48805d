"""Text preprocessing for language model training: extraction, filtering, deduplication, packing.

Operators take and return DataFrames. Each reads only its documented columns, so extra input
columns have no effect, regardless of their names. ``queries`` applies the operators to a directory
of tables. The rest of the library does not depend on this package.
"""
