"""DataFrame operators: merges, keys, checks, facts and analytics."""
