"""Column expressions shared by the operators: JSON access, strict casts, rates and keys."""
