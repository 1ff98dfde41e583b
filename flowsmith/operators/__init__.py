"""DataFrame -> DataFrame steps of flow enrichment and preparation."""
