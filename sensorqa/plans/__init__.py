"""Composite jobs: the clean layer, loading, publishing and refreshing."""
