"""Reading the input tables and writing job outputs."""
