"""Analyses beyond the standard suites: customer behaviour over time, revenue sources and product importance."""
