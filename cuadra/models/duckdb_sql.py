"""DuckDB reference queries for tests. Each returns the rows a model scores, without the prediction column."""

SCORED_VOUCHERS = """
SELECT DISTINCT id_bono, NOT EXISTS (FROM pago WHERE pago.id_bono = b.id_bono) AS unpaid
FROM bono_consulta b WHERE year(fecha_bono) = 2024
"""

ESTIMATED_PROPERTIES = """
SELECT nro_propiedad, valor_arriendo, (valor_arriendo > 0 AND year(fecini_arriendo) < 2023) IS TRUE AS is_training
FROM propiedad
"""

FORECAST_PATIENTS = """
SELECT numrun, count(DISTINCT id_bono) FILTER (year(fecha_bono) = 2023) AS visits_2023,
    count(DISTINCT id_bono) FILTER (year(fecha_bono) = 2024) AS visits_2024
FROM persona LEFT JOIN bono_consulta ON pac_run = numrun GROUP BY 1
"""

SEGMENTED_DEBTORS = """
SELECT numrun, count(*) AS instalments, avg(valor_cuota) AS mean_value, greatest(max(cupo_disp_compra), 0) AS top_limit
FROM cuota JOIN tarjeta USING (nro_tarjeta) JOIN persona USING (numrun)
WHERE year(fecha_venc_cuota) = 2024 AND valor_cuota > 0 GROUP BY 1
"""
