"""Column and SQL expressions shared by the operators."""
