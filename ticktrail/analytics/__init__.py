"""Delivery and engagement reports. Each takes the raw feeds and does its own cleaning."""
