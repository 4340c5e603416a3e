"""Column expressions and small driver-side values (name lists, combinations)."""
