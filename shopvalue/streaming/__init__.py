"""Structured Streaming jobs that keep the commerce base, the quality row,
customer value and the monthly tables current while export rows arrive."""
