"""DuckDB reference queries for testing the analyses, including exact baselines for the approximate ones."""

from cuadra.audits.duckdb_sql import SUPERVISOR_PAIRS
from cuadra.functions.duckdb_sql import parse_date

DEBTOR_EXPOSURE = """
WITH held AS (
    SELECT numrun, count(*) AS n, sum(cupo_disp_compra)::BIGINT AS total FROM tarjeta GROUP BY 1
), pending AS (
    SELECT numrun, count(*) AS n, sum(valor_cuota)::BIGINT AS total, min(fecha_venc_cuota) AS next_due
    FROM (SELECT DISTINCT * FROM cuota) JOIN tarjeta USING (nro_tarjeta)
    WHERE fecha_venc_cuota >= DATE '2025-09-15' GROUP BY 1
)
SELECT numrun, coalesce(held.n, 0) AS cards, coalesce(held.total, 0) AS available,
    coalesce(pending.n, 0) AS pending_count, coalesce(pending.total, 0) AS pending_amount, next_due,
    pending_amount > available AS over_limit
FROM persona LEFT JOIN held USING (numrun) LEFT JOIN pending USING (numrun)
"""

VOUCHER_SETTLEMENT = """
SELECT id_bono, costo, count(monto) AS payments, coalesce(sum(monto), 0)::DECIMAL(24, 2) AS paid,
    (costo - paid)::DECIMAL(24, 2) AS balance, max(fecha_pago) AS last_paid,
    CASE WHEN costo IS NULL THEN 'unpriced' WHEN balance = 0 THEN 'settled' WHEN balance < 0 THEN 'overpaid'
        WHEN payments = 0 THEN 'unpaid' ELSE 'short' END AS status
FROM (SELECT DISTINCT * FROM bono_consulta)
LEFT JOIN (SELECT DISTINCT id_pago, id_bono, fecha_pago, monto FROM pago WHERE monto IS NOT NULL) USING (id_bono)
GROUP BY id_bono, costo
"""

UNPAID_VOUCHER_AGEING = """
WITH unpaid AS (
    SELECT DISTINCT *, DATE '2025-09-15' - fecha_bono AS age FROM bono_consulta ANTI JOIN pago USING (id_bono)
)
SELECT coalesce(upper(nullif(insurer.nombre, '')), 'Sin Sistema') AS health_system,
    CASE WHEN age IS NULL THEN 'undated' WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
        WHEN age <= 365 THEN '91-365' ELSE 'over 365' END AS age_band,
    count(*) AS vouchers, count(DISTINCT pac_run) AS patients, coalesce(sum(costo), 0)::BIGINT AS amount
FROM unpaid LEFT JOIN persona ON numrun = pac_run
LEFT JOIN catalogo cover ON cover.lista = 'salud' AND cover.codigo = sal_id
LEFT JOIN catalogo insurer ON insurer.lista = 'sistema_salud' AND insurer.codigo = cover.cod_padre
GROUP BY 1, 2
"""

LAPSED_PATIENTS = """
SELECT pac_run, esp_id, coalesce(telefono::VARCHAR, 'Sin Información') AS phone
FROM (
    SELECT pac_run, esp_id FROM bono_consulta WHERE year(fecha_bono) = 2023
    EXCEPT
    SELECT pac_run, esp_id FROM bono_consulta WHERE year(fecha_bono) = 2024
) LEFT JOIN persona ON numrun = pac_run
"""

MONTHLY_LEDGER = """
WITH visits AS (SELECT DISTINCT * FROM bono_consulta), entries(numrun, booked, kind, amount) AS (
    SELECT numrun, fecha_venc_cuota, 'instalment', valor_cuota
    FROM (SELECT DISTINCT * FROM cuota) JOIN tarjeta USING (nro_tarjeta)
    UNION ALL SELECT pac_run, fecha_bono, 'voucher', costo FROM visits
    UNION ALL SELECT pac_run, fecha_pago, 'payment', monto
    FROM (SELECT DISTINCT id_pago, id_bono, fecha_pago, monto FROM pago) JOIN visits USING (id_bono)
), months AS (
    SELECT numrun, date_trunc('month', booked)::DATE AS month_start,
        sum(if(kind = 'instalment', amount, 0))::BIGINT AS instalments,
        sum(if(kind = 'voucher', amount, 0))::BIGINT AS vouchers,
        sum(if(kind = 'payment', amount, 0))::DECIMAL(24, 2) AS payments
    FROM entries WHERE numrun IS NOT NULL AND booked IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
)
SELECT *,
    (sum(instalments + vouchers - payments) OVER (PARTITION BY numrun ORDER BY month_start))::DECIMAL(24, 2) AS balance
FROM months
"""

TURNAROUND = f"""
WITH latest AS (
    SELECT *, {parse_date("fecha_ingreso")} AS entered, {parse_date("fecha_salida")} AS released
    FROM mantencion WHERE num_mantencion IS NOT NULL AND cod_sucursal <> ''
    QUALIFY row_number() OVER (PARTITION BY num_mantencion, cod_sucursal ORDER BY nro_linea DESC) = 1
), described AS (
    SELECT *, if(estado = 'Entregado' AND released >= entered, released - entered, NULL) AS stay,
        (SELECT count(DISTINCT cod_servicio) FROM detalle_servicio d
         WHERE mantencion_num = num_mantencion AND d.cod_sucursal = latest.cod_sucursal) AS done
    FROM latest WHERE entered IS NOT NULL
)
SELECT cod_sucursal, date_trunc('month', entered)::DATE AS month_start, count(*) AS order_count,
    count(stay) AS delivered, avg(stay) AS mean_days, sum(done)::BIGINT AS services
FROM described GROUP BY 1, 2
"""

TEAM_PAYROLL = f"""
WITH RECURSIVE {SUPERVISOR_PAIRS}
SELECT boss AS rut, count(*) AS team_size, count(*) FILTER (rut_supervisor = boss) AS direct_reports,
    coalesce(sum(sueldo), 0)::BIGINT AS payroll,
    (sum(if(sueldo BETWEEN 600000 AND 900000, sueldo, 0))::BIGINT * 0.05)::DECIMAL(24, 2) AS raise_cost
FROM above JOIN empleado USING (rut)
WHERE above.rut <> boss
GROUP BY boss
"""

SORTED_AMOUNTS_BY_BRANCH = """
SELECT id_sucursal, list(monto_total_transaccion ORDER BY monto_total_transaccion)
FROM (SELECT DISTINCT * FROM transaccion) WHERE monto_total_transaccion > 0 GROUP BY 1
"""

EXACT_PATIENTS_BY_SPECIALTY = """
SELECT esp_id, coalesce(visit_year::VARCHAR, 'all'), count(*), count(DISTINCT pac_run)
FROM (SELECT esp_id, pac_run, year(fecha_bono) AS visit_year FROM bono_consulta)
WHERE COLUMNS(*) IS NOT NULL GROUP BY esp_id, ROLLUP (visit_year)
"""

DOSES = """
SELECT DISTINCT ON (id_receta, id_medicamento) id_receta, id_medicamento, unidades_medicamento, dias_tratamiento
FROM carga_receta WHERE tipo = 'dosis' AND id_medicamento IS NOT NULL ORDER BY nro_linea
"""

STOCK_COVER = f"""
WITH demands AS (
    SELECT id_medicamento, id_receta, unidades_medicamento,
        sum(unidades_medicamento) OVER (PARTITION BY id_medicamento ORDER BY fecha_emision, id_receta) AS needed
    FROM ({DOSES}) JOIN receta USING (id_receta)
    WHERE unidades_medicamento > 0 AND fecha_emision <= DATE '2025-09-15'
        AND (fecha_vencimiento < DATE '2025-09-15') IS NOT TRUE
)
SELECT id_medicamento, stock, count(id_receta) AS prescriptions, coalesce(max(needed), 0)::BIGINT AS units,
    count(*) FILTER (needed <= stock) AS covered,
    first(id_receta ORDER BY needed) FILTER (needed > greatest(stock, 0)) AS first_uncovered,
    greatest(units - greatest(stock, 0), 0) AS shortfall
FROM medicamento LEFT JOIN demands USING (id_medicamento) GROUP BY 1, 2
"""

TREATMENT_EPISODES = f"""
WITH treatments AS (
    SELECT rut_pac, id_medicamento, rut_med, fecha_emision, dias_tratamiento AS days,
        fecha_emision - DATE '1970-01-01' AS first_day
    FROM ({DOSES}) JOIN receta USING (id_receta)
    WHERE dias_tratamiento > 0 AND rut_pac IS NOT NULL AND fecha_emision IS NOT NULL
), starts AS (
    SELECT DISTINCT rut_pac, id_medicamento, fecha_emision AS started FROM treatments t
    WHERE NOT EXISTS (
        FROM treatments e WHERE e.rut_pac = t.rut_pac AND e.id_medicamento = t.id_medicamento
            AND e.first_day < t.first_day AND e.first_day + e.days >= t.first_day
    )
)
SELECT t.rut_pac, t.id_medicamento, started, max(first_day + days) - min(first_day) AS covered_days,
    count(*) AS treatments, count(DISTINCT rut_med) AS doctors, (sum(days) - covered_days)::BIGINT AS excess_days
FROM treatments t ASOF JOIN starts s
    ON s.rut_pac = t.rut_pac AND s.id_medicamento = t.id_medicamento AND t.fecha_emision >= s.started
GROUP BY 1, 2, 3
"""
