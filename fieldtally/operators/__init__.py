"""DataFrame transformations. Operators do not read source tables or write outputs."""
