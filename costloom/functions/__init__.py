"""Column expressions: per-row rules that stay inside generated code."""
