"""Column expressions for email text, headers, addresses, dates and tokenization."""
