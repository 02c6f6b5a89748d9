"""Slow, row-by-row Python reference implementations of the jobs, used as test oracles."""
