"""Column expressions shared by the operators: path parts, JSON members, key masking."""
