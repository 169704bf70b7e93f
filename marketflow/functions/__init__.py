"""Column expressions shared by the operators: money, time and random draws."""
