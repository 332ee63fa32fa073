"""Table schemas, loaders and landing jobs."""
