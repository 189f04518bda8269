"""Operators for preparing language-model training data: search, tokenizing, filtering, removal of copies, packing."""
