"""Loyalty analytics for a retail chain: customers, product groups and personalized offers."""
