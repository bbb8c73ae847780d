"""Fraud control backtests on historical orders, and A/B trials of those controls."""
