"""DataFrame operators: validation, enrichment, marts, checks and derivations."""
