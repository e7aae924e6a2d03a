"""Prepare text corpora for language-model training: filtering, deduplication, search and tokenization.

The package builds on the library's general operators. Nothing else in the library imports it.
"""
