"""Column expressions (text, numbers, geography, time) shared by the operators."""
