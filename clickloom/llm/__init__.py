"""Operators for preparing language-model training data: filters, duplicates, leaks, tokens, scores."""
