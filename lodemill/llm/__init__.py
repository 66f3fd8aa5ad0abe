"""Training data preparation for language models: filtering, deduplication, formatting and tokenization.

This package is optional: the rest of the library never imports it.
"""
