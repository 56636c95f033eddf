"""Jobs: each reads the stored tables from a folder and returns a DataFrame."""
