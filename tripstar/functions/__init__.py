"""Column expressions and name rules shared by the cleaning and load steps."""
