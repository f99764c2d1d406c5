"""Writers for catalog tables, JSON Lines and incrementally loaded tables."""
