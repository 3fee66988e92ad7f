"""Reusable DataFrame transformations: staging, history, joins, sequences and fraud rules."""
