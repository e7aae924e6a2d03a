"""Incremental loads that apply each delivery to stored tables exactly once, without a full rebuild."""
