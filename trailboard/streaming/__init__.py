"""Structured Streaming versions of the leaderboards and monitors."""
