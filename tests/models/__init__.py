"""Unoptimized, row-by-row reference models of the jobs in pure Python. They share no code with the library."""
