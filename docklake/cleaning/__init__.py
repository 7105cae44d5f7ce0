"""Clean raw rows into the curated schema using the station dimension and per-feed validation rules."""
