"""Structured Streaming variants of the feed jobs: the feed arrives as files
in batches of any size and order, and results survive restarts."""
