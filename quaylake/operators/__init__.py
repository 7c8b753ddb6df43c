"""DataFrame operators: normalisation, upserts, checks, analytics."""
