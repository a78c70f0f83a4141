"""Column functions built from Spark expressions: JSON bodies, text clean-up, coordinates."""
