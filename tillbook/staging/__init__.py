"""Staging layer: typed, cleaned rows from the raw connector tables, used by every report."""
