"""Fuzzy matching and entity resolution for brands, models and vehicles."""
