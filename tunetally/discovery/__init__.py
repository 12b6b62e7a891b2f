"""Relations between tracks, artists and listeners: similarity, duplicates and graphs."""
