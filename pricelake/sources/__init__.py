"""Readers for stored tables, the location list and landed provider responses."""
