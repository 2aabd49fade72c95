"""Structured Streaming jobs: fold landed drops into the snapshot, and scrape pages as they arrive."""
