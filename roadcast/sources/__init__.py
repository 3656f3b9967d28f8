"""Readers and writers: zone catalog, file-backed topics, zone tables and HTTP polling."""
