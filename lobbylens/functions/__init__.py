"""Column functions: text profiles, name rules, dates and numbers, all as built-in Spark expressions."""
