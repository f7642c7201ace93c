"""Column-level building blocks: field parsing, date rules and text forms."""
