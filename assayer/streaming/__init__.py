"""Continuous refinement of landing order lines, orders and customer changes."""
