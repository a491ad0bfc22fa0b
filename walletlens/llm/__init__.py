"""Text corpus preprocessing for language model training.

Each module provides one DataFrame operator, and `walletlens.llm.jobs` applies them to a data directory. Nothing
else in the library depends on this package.
"""
