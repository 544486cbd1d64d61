"""Whole jobs and the entry points that run an operator over the stored tables."""
