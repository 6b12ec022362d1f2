"""Column expressions shared by the operators: phones, quality flags, names and arguments."""
