"""Column expressions: calendar arithmetic, labels, slugs and keys."""
