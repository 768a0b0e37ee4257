"""Jobs that score, rank and compare players."""
