"""Column expressions (parsing, calendar keys, paths, bands, tokens)."""
