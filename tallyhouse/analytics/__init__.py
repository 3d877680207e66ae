"""Reports that build on the star schema: revenue trends, categories, customers and cards."""
