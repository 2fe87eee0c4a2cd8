"""Column helpers and distributed statistics used by the operators."""
