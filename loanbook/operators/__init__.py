"""Reusable DataFrame transforms: cleaning rules, joins and selections."""
