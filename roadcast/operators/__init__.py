"""Batch and streaming DataFrame operators over zones, responses, messages and points."""
