"""DataFrame operators: the posts pipeline, stored-tier readers, lookups and trends."""
