SELECT * FROM {{daily_climate}}
