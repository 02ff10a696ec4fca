"""Text preprocessing for language-model training: extraction, filtering, deduplication, encoding and sharding.

This subpackage depends on the library's shared helpers, but nothing else in the library depends on it.
"""
