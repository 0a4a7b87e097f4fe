"""Reusable DataFrame operators: keyed dedup and upsert, quality rules,
conforming projections, unions, joins and aggregates."""
