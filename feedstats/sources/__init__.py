"""Readers for the feeds, their archive, the broker and the exported document store."""
