"""Domain models and analyses of the catalog, review and price tables."""
