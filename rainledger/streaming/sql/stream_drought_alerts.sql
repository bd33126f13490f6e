SELECT *, if(rain_mm < 80, 'CRÍTICO', 'ATENÇÃO') AS status_hidrico FROM {{covered_months}} WHERE rain_mm < 120
