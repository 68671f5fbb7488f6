"""Column expressions for text cleaning, strict parsing, exact money arithmetic and the fiscal calendar."""
