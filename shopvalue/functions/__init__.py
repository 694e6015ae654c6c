"""Column expressions shared by the operators: parameter lookup, text cleaning,
safe ratios and display formatting.  All are built-in Spark expressions."""
