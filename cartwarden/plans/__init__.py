"""Transformations from raw tables to one scored row per order: cleaning, joins, features, signals and scores."""
