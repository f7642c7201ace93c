"""Trailing-window leaderboards over daily upload logs, built on Spark DataFrames."""
