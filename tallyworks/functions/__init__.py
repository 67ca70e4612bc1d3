"""Column expressions for money, rates and calendar dates."""
