"""Readers for the feed tables, raw provider responses and saved JSON files,
and writers for the exports."""
