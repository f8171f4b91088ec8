"""Preparing text collections for language-model training: duplicates, tokens, mixtures, secrets, licences, quality.

Every operator takes a DataFrame of documents and names of its id and text columns. Nothing else in the library
imports this subpackage.
"""
