"""Reading the raw marketplace tables and writing/reading the outputs."""
