"""Approximate queries using fixed-size sketches and sampling."""
