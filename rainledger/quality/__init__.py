"""Data quality checks, profiles and audits for the stored weather data."""
