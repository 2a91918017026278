"""DuckDB reference queries used by tests to compute each stream's expected output from the full extract."""

from cuadra.reports.duckdb_sql import ANALYSED_PURCHASES

REPRICED_PURCHASES = f"""
SELECT DISTINCT nro_transaccion, nro_tarjeta, fecha_transaccion, id_sucursal, monto_total_transaccion, monto_reajustado
FROM ({ANALYSED_PURCHASES})
"""

LIMIT_ALERTS = """
WITH running AS (
    SELECT nro_tarjeta, date_trunc('month', fecha_transaccion)::DATE AS month_start, nro_transaccion,
        fecha_transaccion AS crossed_at,
        (sum(monto_total_transaccion) OVER (card_month ORDER BY fecha_transaccion, nro_transaccion))::BIGINT
            AS spent_then,
        (sum(monto_total_transaccion) OVER card_month)::BIGINT AS month_total, cupo_disp_compra
    FROM (SELECT DISTINCT * FROM transaccion) JOIN tarjeta USING (nro_tarjeta)
    WHERE fecha_transaccion IS NOT NULL AND monto_total_transaccion IS NOT NULL
    WINDOW card_month AS (PARTITION BY nro_tarjeta, date_trunc('month', fecha_transaccion))
)
SELECT * EXCLUDE (cupo_disp_compra) FROM running WHERE spent_then > cupo_disp_compra
QUALIFY row_number() OVER (PARTITION BY nro_tarjeta, month_start ORDER BY crossed_at, nro_transaccion) = 1
"""

MONTHLY_DOCTOR_REVENUE = """
SELECT rut_med, date_trunc('month', fecha_bono)::DATE AS month_start, count(*) AS vouchers,
    coalesce(sum(costo), 0)::BIGINT AS revenue, max(fecha_bono) AS last_visit
FROM (SELECT DISTINCT * FROM bono_consulta) JOIN empleado ON rut = rut_med
WHERE fecha_bono IS NOT NULL AND car_id NOT IN (100, 500, 600)
GROUP BY 1, 2
"""

OVERDUE_VOUCHERS = """
SELECT DISTINCT id_bono, pac_run, fecha_bono, costo, fecha_bono + 30 AS deadline
FROM bono_consulta b
WHERE deadline < DATE '2025-09-15'
    AND NOT EXISTS (FROM pago p WHERE p.id_bono = b.id_bono AND monto > 0 AND fecha_pago <= fecha_bono + 30)
"""

PAYMENT_QUALITY = """
WITH checked AS (
    SELECT *, CASE WHEN id_pago IS NULL OR id_bono IS NULL OR fecha_pago IS NULL OR monto IS NULL THEN 'required'
        WHEN monto <= 0 THEN 'amount'
        WHEN id_bono NOT IN (SELECT id_bono FROM bono_consulta) THEN 'voucher' END AS fault
    FROM pago
), decided AS (
    SELECT *, coalesce(fault,
        if(nro_linea = min(nro_linea) OVER (PARTITION BY id_pago, fault), 'accepted', 'duplicate')) AS outcome
    FROM checked
)
SELECT fecha_carga, outcome, count(*) AS line_count, coalesce(sum(monto), 0)::DECIMAL(24, 2) AS amount
FROM decided GROUP BY 1, 2
"""

ORDER_STATES = """
WITH used AS (
    SELECT *, CASE estado WHEN 'Reserva' THEN 1 WHEN 'Ingresado' THEN 2 ELSE 3 END AS progress,
        estado <> lag(estado) OVER history AS changed, progress < lag(progress) OVER history AS reversed
    FROM mantencion
    WHERE num_mantencion IS NOT NULL AND cod_sucursal <> ''
        AND estado IN ('Reserva', 'Ingresado', 'Entregado', 'Anulado')
    WINDOW history AS (PARTITION BY num_mantencion, cod_sucursal ORDER BY nro_linea)
)
SELECT num_mantencion, cod_sucursal, arg_max(estado, nro_linea) AS estado, max(nro_linea) AS last_line,
    count(*) FILTER (changed) AS changes, count(*) FILTER (reversed) AS reversals
FROM used GROUP BY 1, 2
"""
