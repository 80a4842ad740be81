"""DataFrame -> DataFrame operators. Each works on batch and, where it is stateless or a windowed
aggregate, on streaming DataFrames as well."""
