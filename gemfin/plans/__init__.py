"""Composed datasets: grouped and detail comparison datasets, exports and refreshes."""
