"""Column functions: text cleaning, token extraction and emotion scorers."""
