"""Column expressions shared by the operators: rule lists, text, domains, JSON."""
