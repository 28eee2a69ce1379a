"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and encoding.

Nothing else in the library depends on this package.
"""
