"""Readers of the raw inputs, HTML table extraction, and writers."""
