"""Table operators with explicit rules for NULLs, ties and row order."""
