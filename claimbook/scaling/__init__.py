"""General-purpose distributed operations for very large tables and skewed keys."""
