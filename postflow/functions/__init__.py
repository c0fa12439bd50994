"""Column expressions: text cleaning, name folding, date parsing and HTML extraction."""
