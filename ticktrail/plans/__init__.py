"""End-to-end jobs: the full refresh, its stages, and incrementally maintained tables."""
