"""DataFrame transformations that are independent of files and table names."""
