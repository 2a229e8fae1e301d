"""Column expressions shared by the analyses (money, time, regions, segments)."""
