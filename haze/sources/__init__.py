"""Readers for the warehouse inputs: wide readings, boundaries, CSV drops, feeds."""
