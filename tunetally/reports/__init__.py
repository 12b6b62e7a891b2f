"""Reports on charts, genres, listeners and tracks."""
