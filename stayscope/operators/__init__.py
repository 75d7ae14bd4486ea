"""DataFrame operators. Each takes and returns DataFrames; I/O happens elsewhere."""
