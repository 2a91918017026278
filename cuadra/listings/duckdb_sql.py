"""Independent DuckDB SQL reference queries for testing the listings. Each is named after its `run_` function."""

from cuadra.functions.duckdb_sql import (
    age_rounded_up,
    completed_years,
    format_long_date,
    format_masked_number,
    minute_of_day,
    parse_date,
    rounded_mean,
    shift_months,
    format_short_date,
    title_case,
    format_zero_padded_id,
)

OVERDRAWN_CLIENTS = """
SELECT numrun, fecha_inscripcion, credito, saldo FROM persona
WHERE estado = 'A' AND fecha_inscripcion <= DATE '2025-09-15' AND saldo > credito
"""

POSTAL_ONLY_CLIENTS = """
SELECT numrun, direccion FROM persona WHERE telefono IS NULL AND coalesce(email, '') = '' AND direccion <> ''
"""

ADDRESSES_WITH_WORD = (
    "SELECT numrun, direccion FROM persona WHERE lower(direccion) LIKE '%ágora%'"
)

CONTACT_SHEET = """
SELECT numrun, coalesce(telefono::VARCHAR, 'Sin Información') AS phone, coalesce(saldo, 0) AS balance,
    coalesce(fecha_inscripcion, DATE '2025-09-15') AS client_since
FROM persona
"""

DIALLING_LIST = """
SELECT numrun, telefono::VARCHAR AS telefono, cod_comuna::VARCHAR AS cod_comuna FROM persona WHERE telefono IS NOT NULL
"""

FULL_NAMES = "SELECT numrun, concat(pnombre, ' ', snombre, ' ', appaterno, ' ', apmaterno) AS name FROM persona"

MAILING_LABELS = f"""
SELECT numrun, {title_case("concat(pnombre, ' ', appaterno)")} AS name,
    if(direccion <> '', {title_case("direccion")}, NULL) AS address
FROM persona
"""

ONE_LINE_ADDRESSES = "SELECT numrun, replace(nullif(direccion, ''), chr(10), ', ') AS address FROM persona"

MATCHING_KEYS = "SELECT numrun, upper(nullif(appaterno, '')) AS surname, lower(nullif(email, '')) AS email FROM persona"

TRAILING_BLANKS = "\nUNION ALL\n".join(
    f"""SELECT numrun, '{column}' AS column_name, {column} AS typed, nullif(rtrim({column}, ' '), '') AS trimmed
    FROM persona WHERE {column} LIKE '% '"""
    for column in ("pnombre", "snombre", "appaterno", "apmaterno", "estado")
)

MAIL_DOMAINS = """
SELECT nullif(regexp_replace(email, '^[^@]*@', ''), '') AS domain, count(*) AS people FROM persona GROUP BY 1
"""

NATIONAL_IDS = f"""
SELECT numrun, concat(numrun, '-', dvrun) AS plain, concat({format_masked_number("numrun", 8, 11)}, '-', dvrun) AS dotted,
    concat({format_zero_padded_id("numrun")}, '-', dvrun) AS zero_filled
FROM persona
"""

AGES = f"""
SELECT numrun, {completed_years("fecha_nacimiento", "(DATE '2025-09-15')")} AS completed_years,
    {age_rounded_up("fecha_nacimiento")} AS started_years
FROM persona
"""

JOINERS_BY_YEAR = "SELECT year(fecha_inscripcion)::INTEGER AS joining_year, count(*) AS people FROM persona GROUP BY 1"

BUDGETED_PATIENTS = """
SELECT numrun, sal_id, coalesce(nullif(insurer.nombre, ''), 'Sin Sistema') AS health_system
FROM persona
JOIN catalogo cover ON cover.lista = 'salud' AND cover.codigo = sal_id
JOIN catalogo insurer ON insurer.lista = 'sistema_salud' AND insurer.codigo = cover.cod_padre
WHERE insurer.sigla NOT IN ('', 'I', 'CP')
"""

UNUSED_CREDIT_RANKING = """
SELECT row_number() OVER (ORDER BY credito::HUGEINT - saldo DESC NULLS FIRST, numrun) AS place, numrun FROM persona
ORDER BY place
"""

CLIENT_DIRECTORY = f"""
SELECT *, row_number() OVER (ORDER BY name, rut) AS place
FROM (
    SELECT {title_case("concat(appaterno, ' ', pnombre)")} AS name, concat({format_masked_number("numrun", 8, 11)}, '-', dvrun) AS rut
    FROM persona
)
ORDER BY place
"""

PAYSLIPS = """
SELECT rut AS employee, concat(pnombre, ' ', apaterno) AS name,
    (sueldo::HUGEINT + coalesce(bono_jefatura, 0))::DECIMAL(20, 0) AS gross_pay,
    coalesce(monto_impuestos, 0) AS tax, (gross_pay - tax)::DECIMAL(20, 0) AS net_pay
FROM empleado
"""

PAY_ANOMALIES = """
SELECT rut, sueldo, bono_jefatura, rut_supervisor FROM empleado
WHERE sueldo < 510000 OR (bono_jefatura > sueldo AND rut_supervisor IS NOT NULL)
"""

TAX_BURDEN = """
SELECT rut, (12 * (pay - tax))::DECIMAL(24, 0) AS yearly_net,
    ((sign(tax) * sign(pay) * ((20000 * abs(tax) + abs(pay)) // nullif(2 * abs(pay), 0)))::DECIMAL(30, 0)
        * 0.01)::DECIMAL(24, 2) AS tax_percentage
FROM (SELECT rut, sueldo::HUGEINT AS pay, monto_impuestos::HUGEINT AS tax FROM empleado)
"""

ROUNDED_RAISES = "SELECT rut, sueldo, round(sueldo * 1.05)::DECIMAL(20, 0) AS raised_salary FROM empleado"

PRINTED_PAY = f"""
SELECT rut, {format_masked_number("sueldo", 8, 11)} AS sueldo, {format_masked_number("bono_jefatura", 8, 11)} AS bono_jefatura,
    {format_masked_number("monto_impuestos", 8, 11)} AS monto_impuestos
FROM empleado
"""

BADGES = """
SELECT rut, lpad(concat(rut, '-', dv_run), 12, '*') AS id_field, lpad(cod_mecanico::VARCHAR, 6, '0') AS number_field,
    lpad(nullif(apaterno, ''), 10, ' ') AS surname_field
FROM empleado
"""

BILLING_DOCTORS = (
    "SELECT rut AS rut_med, car_id FROM empleado WHERE car_id NOT IN (100, 500, 600)"
)

STAFF_UNITS = """
SELECT rut, uni_id, coalesce(nullif(nombre, ''), 'Sin Unidad') AS unit
FROM empleado LEFT JOIN catalogo ON lista = 'unidad' AND codigo = uni_id
"""

SALARY_SCALE = """
SELECT car_id, sueldo, rut, row_number() OVER (ORDER BY car_id, sueldo DESC NULLS FIRST, rut) AS place FROM empleado
ORDER BY place
"""

ORDER_DATES = f"""
SELECT nro_linea, {parse_date("fecha_ingreso")} AS fecha_ingreso, {parse_date("fecha_salida")} AS fecha_salida
FROM mantencion
"""

CARDS_REQUESTED_LAST_YEAR = (
    "SELECT * FROM tarjeta WHERE year(fecha_solic_tarjeta) = 2024"
)

CARDS_BY_LIMIT = "SELECT * FROM tarjeta WHERE cupo_disp_compra BETWEEN 0 AND 500000"

CARDS_ABOVE_MEAN_LIMIT = f"""
SELECT * FROM tarjeta WHERE cupo_disp_compra > (SELECT {rounded_mean("cupo_disp_compra")} FROM tarjeta)
"""

UNUSED_CARDS = "SELECT * FROM tarjeta ANTI JOIN transaccion USING (nro_tarjeta)"

CARDS_WITH_REFUNDS = """
SELECT * FROM tarjeta WHERE nro_tarjeta IN (SELECT nro_tarjeta FROM transaccion WHERE monto_total_transaccion < 0)
"""

PRINTED_LIMITS = f"""
SELECT nro_tarjeta, {format_masked_number("cupo_disp_compra", 8, 12, "$")} AS at_home,
    {format_masked_number("cupo_disp_compra", 8, 12, "$", ",")} AS abroad
FROM tarjeta
"""

HOLDERS_BY_CARD_COUNT = """
SELECT cards, count(*) AS holders
FROM (SELECT count(*) AS cards FROM tarjeta WHERE numrun IS NOT NULL GROUP BY numrun) GROUP BY cards
"""

CARD_SPENDING = """
SELECT nro_tarjeta, count(nro_transaccion) AS purchases, coalesce(sum(monto_total_transaccion), 0)::BIGINT AS spent
FROM tarjeta LEFT JOIN transaccion USING (nro_tarjeta) GROUP BY 1
"""

CARD_ACTIVITY = """
SELECT nro_tarjeta, min(fecha_transaccion) AS first_purchase, max(fecha_transaccion) AS last_purchase,
    max(monto_total_transaccion) AS largest_amount
FROM transaccion GROUP BY 1
"""

PURCHASES_WITH_BRANCH = """
SELECT nro_transaccion, monto_total_transaccion, nullif(nombre, '') AS address
FROM transaccion JOIN catalogo ON lista = 'sucursal' AND codigo = id_sucursal
"""

PURCHASES_BY_TIER = """
SELECT CASE WHEN monto_total_transaccion > 500000 THEN 1.00 WHEN monto_total_transaccion > 300000 THEN 1.07
        WHEN monto_total_transaccion >= 200000 THEN 1.05 END AS rate,
    count(*) AS purchases, coalesce(sum(monto_total_transaccion), 0)::BIGINT AS amount
FROM transaccion GROUP BY 1
"""

BRANCHES_ABOVE_MEAN_PURCHASE = f"""
SELECT id_sucursal, {rounded_mean("monto_total_transaccion")} AS mean_amount FROM transaccion GROUP BY 1
HAVING mean_amount > (SELECT {rounded_mean("monto_total_transaccion")} FROM transaccion)
"""

PRINTED_PURCHASE_DATES = """
SELECT nro_transaccion, strftime(fecha_transaccion, '%d-%m-%Y') AS in_letter,
    strftime(fecha_transaccion, '%d/%m/%Y') AS on_statement, strftime(fecha_transaccion, '%d/%m/%y') AS on_receipt
FROM transaccion
"""

PAYOFF_DATES = f"""
WITH agreed AS (
    SELECT *, if(total_cuotas_transaccion BETWEEN 1 AND 120000, total_cuotas_transaccion, NULL) AS n FROM transaccion
), due AS (SELECT nro_transaccion, {shift_months("fecha_transaccion::DATE", "n")} AS last_due FROM agreed)
SELECT nro_transaccion, if(year(last_due) <= 9999, last_due, NULL) AS paid_off FROM due
"""

PORTFOLIO_TOTALS = f"""
SELECT count(*) AS instalments, sum(valor_cuota)::BIGINT AS amount, {rounded_mean("valor_cuota")} AS mean_value,
    min(fecha_venc_cuota) AS first_due, max(fecha_venc_cuota) AS last_due
FROM cuota
"""

TYPICAL_CARD = f"""
SELECT {rounded_mean("n")} AS mean_instalments, max(card_mean) AS top_mean
FROM (SELECT count(*) AS n, {rounded_mean("valor_cuota")} AS card_mean FROM cuota GROUP BY nro_tarjeta)
"""

DUES_BY_OCCUPATION = """
SELECT cod_ocupacion, nullif(nombre, '') AS occupation, count(*) AS instalments,
    coalesce(sum(valor_cuota), 0)::BIGINT AS amount
FROM cuota JOIN tarjeta USING (nro_tarjeta) JOIN persona USING (numrun)
JOIN catalogo ON lista = 'ocupacion' AND codigo = cod_ocupacion
WHERE year(fecha_venc_cuota) = 2025 GROUP BY 1, 2
"""

COLLECTION_QUEUE = """
SELECT *, row_number() OVER (ORDER BY fecha_venc_cuota, nro_tarjeta, nro_transaccion, nro_cuota, valor_cuota) AS place
FROM cuota
ORDER BY place
"""

AFTER_HOURS_VISITS = f"""
SELECT id_bono, rut_med, fecha_bono, hr_consulta FROM bono_consulta WHERE {minute_of_day("hr_consulta")} > 17 * 60 + 15
"""

DOCTOR_WORKLOAD = """
SELECT rut_med, esp_id, year(fecha_bono)::INTEGER AS visit_year, count(*) AS vouchers FROM bono_consulta GROUP BY ALL
"""

VOUCHER_COMPLETENESS = """
SELECT esp_id, count(*) AS vouchers, count(pac_run) AS with_patient, count(*) FILTER (hr_consulta <> '') AS with_time,
    count(costo) AS with_cost
FROM bono_consulta GROUP BY 1
"""

PATIENTS_PER_DOCTOR = """
SELECT rut_med, count(DISTINCT pac_run) AS patients, count(*) AS vouchers FROM bono_consulta GROUP BY 1
"""

FREQUENT_PATIENTS = "SELECT pac_run, count(pac_run) AS vouchers FROM bono_consulta GROUP BY 1 HAVING vouchers >= 10"

DOCTOR_ACTIVITY = """
SELECT rut_med, max(fecha_bono) AS last_visit, if(last_visit >= DATE '2025-01-01', 'active', 'inactive') AS status
FROM bono_consulta GROUP BY 1
"""

NEW_PATIENTS = (
    "SELECT pac_run FROM bono_consulta GROUP BY 1 HAVING year(min(fecha_bono)) = 2025"
)

CASH_JOURNAL = """
SELECT 'charge' AS kind, id_bono, fecha_bono AS booked, costo::DECIMAL(24, 2) AS amount FROM bono_consulta
UNION ALL
SELECT if(monto < 0, 'reversal', 'payment'), id_bono, fecha_pago, abs(monto) FROM pago
"""

TAKINGS_BY_BANK = (
    "SELECT id_banco, sum(monto)::DECIMAL(24, 2) AS takings FROM pago GROUP BY 1"
)

TAKINGS_BY_YEAR = """
SELECT make_date(year(fecha_pago), 1, 1) AS year_start, sum(monto)::DECIMAL(24, 2) AS takings FROM pago GROUP BY 1
"""

RECEIPT_AMOUNTS = "SELECT nro_linea, lpad(replace(monto::VARCHAR, '.', ','), 12, ' ') AS amount_text FROM pago"

FEE_DISTRICT_TENANTS = "SELECT nro_propiedad, id_comuna, numrut_cli FROM propiedad WHERE id_comuna IN (82, 84, 87)"

PROPERTY_TYPES = """
SELECT nro_propiedad, CASE id_tipo_propiedad WHEN 'A' THEN 'Casa' WHEN 'B' THEN 'Departamento' WHEN 'C' THEN 'Local'
    WHEN 'D' THEN 'Parcela sin casa' WHEN 'E' THEN 'Parcela con casa' ELSE 'Otro' END AS label
FROM propiedad
"""

RENT_BY_DISTRICT = f"""
SELECT id_comuna, {rounded_mean("valor_arriendo")} AS mean_rent, {rounded_mean("valor_gasto_comun")} AS mean_fee
FROM propiedad GROUP BY 1
"""

FEE_RANKING = """
SELECT valor_gasto_comun, valor_arriendo, nro_propiedad,
    row_number() OVER (ORDER BY valor_gasto_comun NULLS LAST, valor_arriendo DESC NULLS FIRST, nro_propiedad) AS place
FROM propiedad
ORDER BY place
"""

LEASES_IN_FORCE = """
SELECT nro_propiedad, numrut_cli, DATE '2025-09-15' AS as_of FROM propiedad
WHERE fecini_arriendo < DATE '2025-09-16' AND (fecter_arriendo IS NULL OR fecter_arriendo >= DATE '2025-09-15')
"""

VACANCIES = """
SELECT nro_propiedad,
    ((epoch_us(TIMESTAMP '2025-09-15') - epoch_us(fecter_arriendo) + 432000000) // 864000000 * 0.01)::DECIMAL(12, 2)
        AS vacant_days
FROM propiedad WHERE fecter_arriendo < DATE '2025-09-15'
"""

BILLABLE_MONTHS = """
SELECT nro_propiedad, (date_diff('month', began, ended)
    + if(began = last_day(began) AND ended = last_day(ended), 0, (day(ended) - day(began)) / 31))::DECIMAL(12, 4)
    AS billable_months
FROM (
    SELECT nro_propiedad, fecini_arriendo::DATE AS began, coalesce(fecter_arriendo::DATE, DATE '2025-09-15') AS ended
    FROM propiedad WHERE began IS NOT NULL
)
"""

PRINTED_LEASE_DATES = f"""
SELECT nro_propiedad, {format_long_date("fecini_arriendo")} AS in_letter, {format_short_date("fecini_arriendo")} AS in_listing
FROM propiedad WHERE fecini_arriendo IS NOT NULL
"""

PUBLISHED_PROPERTIES = "SELECT * FROM propiedad"

WORKLOAD_TABLE = DOCTOR_WORKLOAD

CLOSURE_REVIEW = f"""
SELECT DATE '2025-09-15' AS listed_on, nro_tarjeta, numrun, NULL::VARCHAR AS decision FROM ({UNUSED_CARDS})
"""

COLLECTION_LIST = f"SELECT numrun, saldo, credito, NULL::VARCHAR AS collector FROM ({OVERDRAWN_CLIENTS})"

VACANCY_VIEW = f"{VACANCIES}ORDER BY vacant_days DESC, nro_propiedad"

SERVICE_DEMAND = """
SELECT cod_servicio, count(*) AS line_count, sum(cantidad)::BIGINT AS quantity FROM detalle_servicio GROUP BY 1
"""
