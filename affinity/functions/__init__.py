"""Column expressions: field splitting, typed parsing, text normalisation, hashing."""
