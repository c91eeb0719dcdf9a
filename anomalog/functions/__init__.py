"""Column expressions: text normalisation, duration parsing, split keys, ids."""
