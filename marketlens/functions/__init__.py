"""Column helpers used by the operators and reports."""
