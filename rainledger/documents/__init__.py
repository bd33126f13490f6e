"""Semi-structured JSON with no predefined schema: saved observation files and payloads with new variables."""
