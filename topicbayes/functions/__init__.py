"""Column expressions: the text cleaning rules and tokenization."""
