"""Structured Streaming jobs that keep tables up to date as files arrive.

Records can reach the registry months late and out of order, and none may be dropped, so no job
sets a watermark. Each job's docstring describes how it keeps its state small instead.
"""
