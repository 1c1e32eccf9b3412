"""Column expressions: RDF terms, globs, paths and text helpers."""
