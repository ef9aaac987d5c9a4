"""DataFrame operators: staging, exact ranks and medians, keyed merges, as-of lookups."""
