"""Readers for the landed feed and config tables, and the bar store."""
