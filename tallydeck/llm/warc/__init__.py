"""WARC 1.1 web archives with Zstandard dictionary compression."""
