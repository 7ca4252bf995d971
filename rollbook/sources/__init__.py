"""Source readers that list delivered files, read their bytes and parse their records."""
