"""General-purpose DataFrame operations that tolerate data skew."""
