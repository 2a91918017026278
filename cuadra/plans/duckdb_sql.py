"""DuckDB reference queries that give the expected output of each multi-step job, for use in tests."""

from cuadra.analysis.duckdb_sql import DOSES
from cuadra.functions.duckdb_sql import (
    ascii_upper,
    format_long_date,
    format_masked_number,
    parse_date,
    title_case,
)
from cuadra.reports import duckdb_sql as reports

CHECKED_PAYMENTS = """
checked AS (
    SELECT nro_linea, id_pago, id_bono, if(year(fecha_carga) < 2025, 1, 2) AS batch, nullif(concat_ws(',',
        if(monto <= 0, 'amount', NULL),
        if(id_banco IS NOT NULL AND NOT EXISTS (FROM catalogo WHERE lista = 'banco' AND codigo = id_banco),
            'bank', NULL),
        if(metodo_pago NOT IN ('', 'EFECTIVO', 'TARJETA', 'TRANSFERENCIA'), 'method', NULL),
        if(id_pago IS NULL OR id_bono IS NULL OR fecha_pago IS NULL OR monto IS NULL, 'required', NULL),
        if(id_bono IS NOT NULL AND id_bono NOT IN (SELECT id_bono FROM bono_consulta), 'voucher', NULL)
    ), '') AS faults
    FROM pago
)
"""

PAYMENT_LOAD = f"""
WITH {CHECKED_PAYMENTS}, decided AS (
    SELECT *, coalesce(faults,
        if(row_number() OVER (PARTITION BY id_pago, faults ORDER BY batch, nro_linea) > 1, 'duplicate', NULL)) AS broken
    FROM checked
)
SELECT nro_linea, id_pago, batch, broken IS NULL AS accepted, broken FROM decided
"""

PAYMENT_METHOD_MIGRATION = f"""
SELECT * EXCLUDE (metodo_pago),
    list_position(['EFECTIVO', 'TARJETA', 'TRANSFERENCIA'], {ascii_upper("trim(metodo_pago, ' ')")})::BIGINT
        AS id_metodo_pago
FROM pago WHERE id_metodo_pago > 0
"""

_STAFF_OUTCOMES = """
faulty AS (
    SELECT rut, CASE WHEN coalesce(pnombre, '') = '' OR coalesce(apaterno, '') = '' OR sueldo IS NULL THEN 'required'
        WHEN sueldo < 510000 THEN 'salary'
        WHEN rut_supervisor NOT IN (SELECT rut FROM empleado) THEN 'unknown_supervisor' END AS outcome
    FROM empleado
), fallen(rut, outcome, cause_rut) AS (
    SELECT rut, outcome, rut FROM faulty WHERE outcome IS NOT NULL
    UNION ALL
    SELECT e.rut, 'supervisor_rejected', cause_rut
    FROM fallen JOIN empleado e ON e.rut_supervisor = fallen.rut
    JOIN faulty ON faulty.rut = e.rut AND faulty.outcome IS NULL
)
"""

STAFF_LOAD = f"""
WITH RECURSIVE {_STAFF_OUTCOMES}
SELECT rut, coalesce(outcome, 'accepted') AS outcome, cause_rut FROM empleado LEFT JOIN fallen USING (rut)
"""

STAFF_KEYS = """
WITH counted AS (
    SELECT rut, cod_mecanico,
        if(cod_mecanico IS NULL, 453 + 7 * row_number() OVER (PARTITION BY cod_mecanico ORDER BY rut), NULL) AS made
    FROM empleado
)
SELECT 'always' AS identity_mode, rut, made AS staff_key, if(made IS NULL, 'refused', 'generated') AS status
FROM counted
UNION ALL
SELECT 'by_default', rut, coalesce(cod_mecanico, made),
    CASE WHEN rut > min(rut) OVER (PARTITION BY coalesce(cod_mecanico, made)) THEN 'collision'
        WHEN made IS NULL THEN 'supplied' ELSE 'generated' END
FROM counted
"""

CLINIC_LOAD = """
WITH patients AS (
    SELECT numrun AS row_id, CASE
        WHEN (pnombre <> '' AND appaterno <> '' AND cod_comuna IS NOT NULL
            AND regexp_full_match(dvrun, '[0-9K]')) IS NOT TRUE THEN 'invalid'
        WHEN cod_comuna NOT IN (SELECT codigo FROM catalogo WHERE lista = 'comuna') THEN 'orphan' END AS reason
    FROM persona
), doctors AS (
    SELECT rut AS row_id,
        if(pnombre <> '' AND apaterno <> '' AND regexp_full_match(dv_run, '[0-9K]'), NULL, 'invalid') AS reason
    FROM empleado
), visits AS (
    SELECT DISTINCT id_bono AS row_id, CASE
        WHEN fecha_bono IS NULL OR pac_run IS NULL OR rut_med IS NULL THEN 'invalid'
        WHEN p.row_id IS NULL OR d.row_id IS NULL THEN 'orphan'
        WHEN coalesce(p.reason, d.reason) IS NOT NULL THEN 'parent_rejected' END AS reason
    FROM bono_consulta LEFT JOIN patients p ON p.row_id = pac_run LEFT JOIN doctors d ON d.row_id = rut_med
), submitted AS (
    SELECT nro_linea, id_pago, CASE
        WHEN id_pago IS NULL OR id_bono IS NULL OR fecha_pago IS NULL OR (monto > 0) IS NOT TRUE THEN 'invalid'
        WHEN v.row_id IS NULL OR (id_banco IS NOT NULL AND codigo IS NULL) THEN 'orphan'
        WHEN v.reason IS NOT NULL THEN 'parent_rejected' END AS fault
    FROM pago LEFT JOIN visits v ON v.row_id = id_bono LEFT JOIN catalogo ON lista = 'banco' AND codigo = id_banco
)
SELECT * FROM (
    SELECT 'persona' AS source_table, * FROM patients
    UNION ALL SELECT 'empleado', * FROM doctors
    UNION ALL SELECT 'bono_consulta', * FROM visits
    UNION ALL SELECT 'pago', nro_linea,
        coalesce(fault, if(nro_linea > min(nro_linea) OVER (PARTITION BY id_pago, fault), 'duplicate', NULL))
    FROM submitted
) WHERE reason IS NOT NULL
"""

YEAR_CLOSE = f"""
SELECT 'revenue' AS output_name, count(*) AS row_count, coalesce(sum(total), 0)::BIGINT AS amount
FROM ({reports.DOCTOR_REVENUE})
UNION ALL SELECT 'losses', count(*), coalesce(sum(loss), 0)::BIGINT FROM ({reports.UNPAID_BY_SPECIALTY})
UNION ALL SELECT 'usage', count(*), coalesce(sum(monto_total_bonos), 0)::BIGINT FROM ({reports.PATIENT_USAGE})
"""

REVENUE_BACKFILL = """
SELECT year(fecha_bono)::INTEGER AS visit_year, rut_med, sum(coalesce(costo, 0))::BIGINT AS revenue,
    (sum(coalesce(costo, 0)) FILTER (year(fecha_carga) < 2025))::BIGINT AS previous_revenue,
    CASE WHEN previous_revenue IS NULL THEN 'new' WHEN previous_revenue = revenue THEN 'same'
        ELSE 'changed' END AS restatement
FROM bono_consulta JOIN empleado ON rut = rut_med
WHERE fecha_bono IS NOT NULL AND car_id NOT IN (100, 500, 600)
GROUP BY 1, 2
"""

PATIENT_TOTALS = """
SELECT pac_run, year(fecha_bono)::INTEGER AS visit_year, count(*) AS vouchers,
    coalesce(sum(costo), 0)::BIGINT AS amount, max(fecha_bono) AS last_visit
FROM (SELECT DISTINCT * FROM bono_consulta) WHERE pac_run IS NOT NULL AND fecha_bono IS NOT NULL
GROUP BY 1, 2
"""

CARD_ANALYSIS_RELEASE = f"""
SELECT 'debtors' AS output_name, count(*) AS row_count, coalesce(sum(mean_value), 0)::BIGINT AS amount
FROM ({reports.DEBTOR_ANALYSIS})
UNION ALL
SELECT 'transactions', count(*), coalesce(sum(monto_reajustado), 0)::BIGINT FROM ({reports.ANALYSED_PURCHASES})
"""

CARD_ANALYSIS_INCREMENTS = f"""
SELECT nro_transaccion,
    row_number() OVER (ORDER BY run_no, nro_tarjeta, monto_total_transaccion, nro_transaccion) AS num_analisis,
    run_no, nro_tarjeta, monto_reajustado
FROM (SELECT DISTINCT *, if(year(fecha_carga) < 2025, 1, 2) AS run_no FROM ({reports.ANALYSED_PURCHASES}))
"""

BUCKETED_CARD_TOTALS = """
SELECT nro_tarjeta, numrun, count(*) AS instalments, sum(valor_cuota)::BIGINT AS amount,
    max(fecha_venc_cuota) AS last_due
FROM tarjeta JOIN cuota USING (nro_tarjeta) GROUP BY 1, 2
"""

CLUSTERED_AMOUNT_SEARCH = """
SELECT nro_transaccion, nro_tarjeta, monto_total_transaccion, id_sucursal
FROM transaccion WHERE monto_total_transaccion BETWEEN 200000 AND 300000
"""

CARD_REBUILD = """
WITH held AS (FROM tarjeta SEMI JOIN persona USING (numrun))
SELECT 'tarjeta.numrun' AS child_column, true AS in_force, (SELECT count(*) FROM held) AS child_rows,
    count(numrun) AS orphans_before, 0::BIGINT AS orphans_after
FROM tarjeta ANTI JOIN persona USING (numrun)
""" + "".join(
    f"""UNION ALL SELECT '{child}.nro_tarjeta', false, count(*),
        count(nro_tarjeta) FILTER (nro_tarjeta NOT IN (SELECT nro_tarjeta FROM tarjeta)),
        count(nro_tarjeta) FILTER (nro_tarjeta NOT IN (SELECT nro_tarjeta FROM held))
    FROM {child}
    """ for child in ("transaccion", "cuota")
)

INSTALMENT_NOTICES = f"""
SELECT nro_tarjeta, nro_transaccion, nro_cuota, concat({format_masked_number("numrun", 8, 11)}, '-', dvrun) AS rut,
    {title_case("concat(pnombre, ' ', snombre, ' ', appaterno)")} AS name,
    {format_long_date("fecha_venc_cuota")} AS due_text, {format_masked_number("valor_cuota", 7, 11, "$")} AS amount_text
FROM (SELECT DISTINCT * FROM cuota) JOIN tarjeta USING (nro_tarjeta) JOIN persona USING (numrun)
"""

REGISTER_EXPORT = """
SELECT row_number() OVER (
        ORDER BY cod_comuna, credito::HUGEINT - saldo DESC NULLS FIRST, nullif(appaterno, ''), numrun) AS line_no,
    numrun, cod_comuna, nullif(appaterno, '') AS appaterno
FROM persona
"""

ADDRESS_SEARCH = """
SELECT numrun, direccion, upper(direccion) AS search_key FROM persona WHERE search_key LIKE 'A%'
"""

PATIENT_LIST_SCHEMA_EVOLUTION = """
SELECT numrun, appaterno, fecha_nacimiento, estado FROM persona WHERE year(fecha_inscripcion) >= 2020 AND estado <> ''
UNION ALL
SELECT numrun, appaterno, NULL, 'A' FROM persona WHERE (year(fecha_inscripcion) >= 2020) IS NOT TRUE
"""

TYPED_ORDER_LINES = rf"""
WITH typed AS (
    SELECT *,
        if(length(cod_sucursal) BETWEEN 1 AND 3, rpad(cod_sucursal, 3, ' '), NULL) AS branch,
        {parse_date("fecha_ingreso")} AS entered, {parse_date("fecha_salida")} AS released,
        if(length(patente_auto) BETWEEN 1 AND 8, rpad(patente_auto, 8, ' '), NULL) AS plate,
        round(TRY_CAST(regexp_extract(costo_total, '^-?[0-9]+(\.[0-9])?') AS DECIMAL(30, 1))) AS whole,
        if(regexp_full_match(costo_total, '-?[0-9]+(\.[0-9]+)?') AND abs(whole) < 1e10, whole, NULL)::BIGINT AS total,
        if(length(estado) BETWEEN 1 AND 15, estado, NULL) AS stage
    FROM mantencion
)
SELECT nro_linea, num_mantencion, branch AS cod_sucursal, entered AS fecha_ingreso, released AS fecha_salida,
    plate AS patente_auto, rut_mecanico, total AS costo_total, stage AS estado,
    nullif(concat_ws(',',
        if(typed.cod_sucursal <> '' AND branch IS NULL, 'cod_sucursal', NULL),
        if(typed.costo_total <> '' AND total IS NULL, 'costo_total', NULL),
        if(typed.estado <> '' AND stage IS NULL, 'estado', NULL),
        if(typed.fecha_ingreso <> '' AND entered IS NULL, 'fecha_ingreso', NULL),
        if(typed.fecha_salida <> '' AND released IS NULL, 'fecha_salida', NULL),
        if(typed.patente_auto <> '' AND plate IS NULL, 'patente_auto', NULL)), '') AS faults
FROM typed
"""

CURRENT_ORDERS = """
SELECT num_mantencion, cod_sucursal,
    last(estado ORDER BY nro_linea) FILTER (estado <> '') AS estado,
    last(fecha_salida ORDER BY nro_linea) FILTER (fecha_salida <> '') AS fecha_salida,
    last(patente_auto ORDER BY nro_linea) FILTER (patente_auto <> '') AS patente_auto,
    last(rut_mecanico ORDER BY nro_linea) FILTER (rut_mecanico IS NOT NULL) AS rut_mecanico,
    max(nro_linea) AS last_line
FROM mantencion WHERE num_mantencion IS NOT NULL AND cod_sucursal <> '' GROUP BY 1, 2
"""

VEHICLE_SPLIT = f"""
WITH plated AS (
    SELECT nro_linea, nullif({ascii_upper("regexp_replace(patente_auto, '[ -]', '', 'g')")}, '') AS plate
    FROM mantencion
), vehicles AS (
    SELECT plate, 160 + 5 * row_number() OVER (ORDER BY min(nro_linea)) AS vehicle_id
    FROM plated WHERE plate IS NOT NULL GROUP BY plate
)
SELECT nro_linea, plate, vehicle_id FROM plated LEFT JOIN vehicles USING (plate)
"""

ORDER_KEY_EXTENSION = """
WITH known AS (
    SELECT num_mantencion AS mantencion_num, list(DISTINCT cod_sucursal) AS branches
    FROM mantencion WHERE cod_sucursal <> '' GROUP BY 1
)
SELECT nro_linea, mantencion_num, cod_servicio,
    coalesce(nullif(d.cod_sucursal, ''), if(len(branches) = 1, branches[1], NULL)) AS cod_sucursal,
    coalesce(len(branches), 0) AS branch_count,
    CASE WHEN d.cod_sucursal <> '' THEN if(list_contains(branches, d.cod_sucursal), 'kept', 'mismatch')
        ELSE ['no_parent', 'filled', 'ambiguous'][least(branch_count, 2) + 1] END AS status
FROM detalle_servicio d LEFT JOIN known USING (mantencion_num)
"""

WORKSHOP_REBUILD = f"""
WITH RECURSIVE {_STAFF_OUTCOMES}, mechanics AS (SELECT rut FROM empleado ANTI JOIN fallen USING (rut)),
clients AS (
    SELECT numrun FROM persona WHERE pnombre <> '' AND appaterno <> '' AND regexp_full_match(dvrun, '[0-9K]')
    QUALIFY coalesce(email, '') = '' OR numrun = min(numrun) OVER (PARTITION BY email)
), kept_orders AS (
    SELECT num_mantencion, cod_sucursal, min(nro_linea) AS nro_linea FROM mantencion
    WHERE num_mantencion IS NOT NULL AND rut_mecanico IN (FROM mechanics)
        AND cod_sucursal IN (SELECT sigla FROM catalogo WHERE lista = 'taller' AND sigla <> '')
        AND coalesce(estado, '') IN ('', 'Reserva', 'Ingresado', 'Entregado', 'Anulado')
    GROUP BY 1, 2
), kept_lines AS (
    SELECT min(nro_linea) FROM detalle_servicio d
    WHERE mantencion_num IS NOT NULL AND cod_servicio IN (SELECT codigo FROM catalogo WHERE lista = 'servicio')
        AND (coalesce(cod_sucursal, '') = ''
            OR EXISTS (FROM kept_orders o WHERE num_mantencion = mantencion_num AND o.cod_sucursal = d.cod_sucursal))
    GROUP BY mantencion_num, cod_servicio
)
SELECT 'persona' AS source_table, numrun AS row_id, numrun IN (FROM clients) AS accepted FROM persona
UNION ALL SELECT 'empleado', rut, rut IN (FROM mechanics) FROM empleado
UNION ALL SELECT 'mantencion', nro_linea, nro_linea IN (SELECT nro_linea FROM kept_orders) FROM mantencion
UNION ALL SELECT 'detalle_servicio', nro_linea, nro_linea IN (FROM kept_lines) FROM detalle_servicio
"""

RULE_CHANGES = """
WITH tried(change_no, rule_name, violations) AS (
    SELECT 1, 'email_unique', count(*)
    FROM (FROM persona WHERE email <> '' QUALIFY count(*) OVER (PARTITION BY email) > 1)
    UNION ALL SELECT 2, 'check_digit', count(*) FROM persona WHERE NOT regexp_full_match(dvrun, '[0-9K]?')
    UNION ALL SELECT 3, 'minimum_salary', count(*) FROM empleado WHERE sueldo < 510000
    UNION ALL SELECT 4, 'order_state', count(*)
    FROM mantencion WHERE estado NOT IN ('', 'Reserva', 'Ingresado', 'Entregado', 'Anulado')
    UNION ALL SELECT 5, 'positive_payment', count(*) FROM pago WHERE monto <= 0
    UNION ALL SELECT 6, 'salary_not_negative', count(*) FROM empleado WHERE sueldo < 0
)
SELECT *, if(violations = 0, 'added', 'refused') AS outcome FROM tried
UNION ALL
SELECT 6 + change_no // 3, rule_name, NULL, if(violations = 0, 'dropped', 'absent') FROM tried WHERE change_no IN (3, 6)
"""

HOLDER_SUMMARY = """
SELECT numrun, cod_ocupacion, count(DISTINCT nro_tarjeta) AS cards, max(cupo_disp_compra) AS top_limit,
    count(nro_transaccion) AS large_purchases, coalesce(sum(monto_total_transaccion), 0)::BIGINT AS large_amount
FROM persona JOIN tarjeta USING (numrun)
LEFT JOIN (FROM transaccion WHERE monto_total_transaccion >= 200000) USING (nro_tarjeta)
WHERE cod_ocupacion NOT IN (3, 8, 9) GROUP BY 1, 2
"""

ORDER_COSTS = """
WITH orders AS (
    SELECT num_mantencion, cod_sucursal, count(*) OVER (PARTITION BY num_mantencion) AS namesakes
    FROM mantencion WHERE num_mantencion IS NOT NULL AND cod_sucursal <> '' GROUP BY 1, 2
), counted AS (
    SELECT num_mantencion, o.cod_sucursal, nro_linea, cantidad::HUGEINT * costo AS charge
    FROM orders o
    LEFT JOIN detalle_servicio d ON mantencion_num = num_mantencion
        AND coalesce(nullif(d.cod_sucursal, '') = o.cod_sucursal, namesakes = 1)
    LEFT JOIN tarifa ON codigo = cod_servicio
    QUALIFY row_number() OVER (PARTITION BY num_mantencion, o.cod_sucursal, cod_servicio ORDER BY nro_linea) = 1
)
SELECT num_mantencion, cod_sucursal, count(charge) AS priced_lines, count(nro_linea) - count(charge) AS unpriced_lines,
    coalesce(sum(charge), 0)::BIGINT AS order_cost
FROM counted GROUP BY 1, 2
"""

PRESCRIPTION_TOTALS = f"""
WITH codes AS (SELECT DISTINCT ON (lista, codigo) * FROM catalogo_receta ORDER BY nro_linea),
billed AS (
    SELECT id_receta, string_agg(id_medicamento, ',' ORDER BY id_medicamento) AS medicines,
        sum(unidades_medicamento * precio_unitario) AS billed
    FROM ({DOSES}) LEFT JOIN medicamento USING (id_medicamento) GROUP BY 1
), paid AS (
    SELECT id_receta, sum(monto) AS paid
    FROM (SELECT DISTINCT ON (id_pago) * FROM carga_receta WHERE tipo = 'pago_receta' ORDER BY nro_linea)
    WHERE id_pago IS NOT NULL GROUP BY 1
)
SELECT id_receta, nullif(observaciones, '') AS observaciones, nullif(illness.nombre, '') AS diagnosis,
    nullif(area.nombre, '') AS region, medicines,
    coalesce(billed.billed, 0)::DECIMAL(38, 2) AS billed, coalesce(paid.paid, 0)::DECIMAL(24, 2) AS paid
FROM receta LEFT JOIN billed USING (id_receta) LEFT JOIN paid USING (id_receta)
LEFT JOIN codes illness ON illness.lista = 'diagnostico' AND illness.codigo = id_diagnostico
LEFT JOIN persona ON numrun = rut_pac
LEFT JOIN codes district ON district.lista = 'comuna' AND district.codigo = cod_comuna
LEFT JOIN codes area ON area.lista = 'region' AND area.codigo = district.id_region
"""
