"""The analyses, grouped by subject. Each takes a Clickstream and returns a lazy DataFrame."""
