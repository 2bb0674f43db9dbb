"""Relational building blocks: filters, keyed upserts, id generation, joins, set and aggregate helpers."""
