"""Reusable DataFrame operators: keys, members, upserts and extracts."""
