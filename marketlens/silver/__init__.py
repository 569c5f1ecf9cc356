"""Silver layer: cleaned, typed tables with one row per key."""
