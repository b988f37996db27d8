"""Text corpus preparation for language-model training: filtering, deduplication, mixing, tokenization and search.

Operators read the columns listed in their docstrings and ignore all others, regardless of name. Each document
is processed whole, so a task's memory usage is proportional to its longest document. Nothing else in the library
depends on this package.
"""
