"""Column expressions for parsing values and deriving measures and labels."""
