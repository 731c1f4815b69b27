"""Column expressions shared by the operators: integer text, line splitting, result names."""
