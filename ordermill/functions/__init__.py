"""Column expressions for money, text and dates, using only built-in Spark functions."""
