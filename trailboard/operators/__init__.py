"""Relational operators: aggregates, rankings, reports and analytics."""
