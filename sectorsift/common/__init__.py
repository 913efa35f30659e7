"""Domain-independent Spark utilities: skew-safe joins, running totals and scratch storage."""
