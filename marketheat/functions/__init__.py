"""Column expressions for data cleaning, date arithmetic and display formatting."""
