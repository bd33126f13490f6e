"""Per-site rainfall, drought, heat and wind analytics over deduplicated hourly readings."""
