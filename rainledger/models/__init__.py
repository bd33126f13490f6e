"""Models fitted to the readings: forecasts, climate zones, rainfall distributions and daily anomaly detection."""
