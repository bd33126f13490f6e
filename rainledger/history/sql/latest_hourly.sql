SELECT latitude, longitude, medido_em, measures.*, _loaded_at, copies FROM {{winning_readings}}
