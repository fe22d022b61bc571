"""Column expressions: recodes, text cleaning, dates and report formatting."""
