"""Text-corpus preparation on Spark: filters, duplicate search, formatting, packing and sharding.

Each module holds one operator with a general interface; ``queries`` applies the operators
to whole tables. Nothing outside this subpackage imports it.
"""
