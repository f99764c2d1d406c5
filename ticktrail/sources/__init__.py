"""Readers for spreadsheet exports, stored feeds and file streams."""
