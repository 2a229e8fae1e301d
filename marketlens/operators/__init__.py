"""Distributed building blocks: size-checked broadcast, global ranking,
running sums and exact order statistics without a single-partition window."""
