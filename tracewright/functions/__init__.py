"""Column expressions shared by the analyses, using only built-in Spark functions."""
