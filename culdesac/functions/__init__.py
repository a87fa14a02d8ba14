"""Column expressions used by the operators: text folding and tokens, JSON values,
times and rounding."""
