"""Structured Streaming: the feed read from landing files and loaded micro-batch by micro-batch."""
