"""End-to-end jobs over landed tables; each returns a DataFrame."""
