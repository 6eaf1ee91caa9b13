"""Column expressions and executor-side numpy helpers."""
