"""Storage layer: named tables in a shared folder and scratch space for intermediate results."""
