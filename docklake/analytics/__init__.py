"""Reports over the curated observations."""
