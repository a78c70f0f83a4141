"""Reusable table operations: versioned and merge-by-id tables, named tables, the page archive, load history, components and counts."""
