"""Independent DuckDB SQL reference implementations of the reports, including row order, for comparison in tests."""

from cuadra.functions.duckdb_sql import (
    age_rounded_up,
    completed_years,
    format_masked_number,
    minute_of_day,
    rounded_mean,
    format_short_date,
    title_case,
    format_zero_padded_id,
)

TAX_REBATE = """
SELECT rut, concat(pnombre, ' ', apaterno) AS name, sueldo, monto_impuestos,
    (monto_impuestos * 0.8)::DECIMAL(21, 1) AS rebated_tax,
    (sueldo - monto_impuestos * 0.8)::DECIMAL(21, 1) AS net_salary
FROM empleado
WHERE bono_jefatura IS NULL AND monto_impuestos < 40000
ORDER BY monto_impuestos DESC, nullif(apaterno, '') NULLS LAST, rut
"""

SALARY_ADJUSTMENT = """
SELECT rut, concat(pnombre, ' ', snombre, ' ', apaterno) AS name, sueldo,
    (sueldo * 0.05)::DECIMAL(22, 2) AS raise_amount, (sueldo * 1.05)::DECIMAL(22, 2) AS new_salary
FROM empleado
WHERE sueldo BETWEEN 600000 AND 900000 OR rut_supervisor IS NULL
ORDER BY sueldo NULLS LAST, name DESC, rut
"""

CREDIT_STATUS = f"""
SELECT numrun, rtrim(lpad(concat(numrun, '-', dvrun), 12, '*'), ' ') AS rut,
    {title_case("concat(pnombre, ' ', appaterno)")} AS name,
    coalesce(telefono::VARCHAR, 'Sin telefono') AS phone,
    coalesce(cod_comuna::VARCHAR, 'Sin comuna') AS district,
    estado,
    CASE WHEN 2 * saldo::HUGEINT < credito
            THEN 'BUENO (' || {format_masked_number("credito::HUGEINT - saldo", 7, 11, "$", ",")} || ')'
        WHEN 5 * saldo::HUGEINT <= 4 * credito::HUGEINT
            THEN 'REGULAR (' || {format_masked_number("saldo", 7, 11, "$", ",")} || ')'
        ELSE 'CRITICO' END AS standing,
    if(email <> '', nullif(regexp_replace(email, '^[^@]*@', ''), ''), 'Correo no registrado') AS mail_domain
FROM persona
WHERE estado = 'A' AND credito > 0
ORDER BY concat(pnombre, ' ', appaterno), numrun
"""

PROPERTY_FEES = f"""
SELECT nro_propiedad, upper(nullif(direccion_propiedad, '')) AS address,
    lpad({format_masked_number("valor_arriendo", 8, 12, "$")}, 15, ' ') AS rent,
    lpad({format_masked_number("valor_gasto_comun", 8, 12, "$")}, 15, ' ') AS fee,
    lpad({format_masked_number("valor_gasto_comun * 1.1", 8, 12, "$")}, 15, ' ') AS adjusted_fee,
    'Propiedad ubicada en comuna ' || id_comuna AS location_text
FROM propiedad
WHERE id_comuna IN (82, 84, 87) AND valor_arriendo < 600000 AND nro_dormitorios IS NOT NULL
ORDER BY valor_gasto_comun NULLS LAST, valor_arriendo DESC, nro_propiedad
"""

LEASES = f"""
SELECT *, coalesce(fecter_arriendo, TIMESTAMP '2025-09-15') AS until,
    epoch_us(until) - epoch_us(fecini_arriendo) AS micros,
    {completed_years("fecini_arriendo", "until")} AS full_years
FROM propiedad
"""

LEASE_TENURE = f"""
SELECT nro_propiedad, numrut_cli,
    lpad({format_short_date("fecini_arriendo")}, 25, ' ') AS started,
    coalesce({format_short_date("fecter_arriendo")}, 'PROPIEDAD ACTUALMENTE ARRENDADA') AS ended,
    lpad({format_masked_number("(micros + 43200000000) // 86400000000", 4, 6)}, 15, ' ') AS days_text,
    full_years,
    lpad(CASE WHEN full_years >= 10 THEN 'COMPROMISO DE VENTA' WHEN full_years >= 5 THEN 'CLIENTE ANTIGUO'
        ELSE 'CLIENTE NUEVO' END, 25, ' ') AS category
FROM ({LEASES})
WHERE micros > 365 * 86400000000
ORDER BY days_text DESC, nro_propiedad
"""

RENT_BY_TYPE = f"""
WITH kinds AS (
    SELECT nullif(id_tipo_propiedad, '') AS code, count(nullif(id_tipo_propiedad, '')) AS property_count,
        {rounded_mean("valor_gasto_comun")} AS fee, {rounded_mean("valor_arriendo")} AS rent
    FROM propiedad
    GROUP BY 1
    HAVING sum(valor_arriendo) >= 400000 * count(valor_arriendo)
)
SELECT code AS id_tipo_propiedad, lpad(code, 15, ' ') AS type_text,
    CASE code WHEN 'A' THEN 'Casa' WHEN 'B' THEN 'Departamento' WHEN 'C' THEN 'Local'
        WHEN 'D' THEN 'Parcela sin casa' WHEN 'E' THEN 'Parcela con casa' ELSE 'Otro' END AS label,
    lpad({format_masked_number("fee", 6, 9, "$")}, 20, ' ') AS mean_fee,
    property_count,
    lpad({format_masked_number("rent", 8, 12, "$")}, 25, ' ') AS mean_rent
FROM kinds
ORDER BY code NULLS LAST
"""

RECENT_CLIENTS = f"""
SELECT numrun, concat({format_masked_number("numrun", 8, 11)}, '-', dvrun) AS rut,
    {title_case("concat(pnombre, ' ', appaterno)")} AS name,
    upper(nullif(nombre, '')) AS occupation,
    lpad(strftime(fecha_inscripcion, '%d-%m-%Y'), 20, ' ') AS joined,
    nullif(direccion, '') AS address
FROM persona JOIN catalogo ON lista = 'ocupacion' AND codigo = cod_ocupacion
WHERE cod_tipo_cliente = 10 AND codigo IN (13, 18)
    AND year(fecha_inscripcion) > (SELECT {rounded_mean("year(fecha_inscripcion)")} FROM persona)
ORDER BY rut, numrun
"""

CREDIT_INCREASE = f"""
SELECT nro_tarjeta, lpad(concat(numrun, '-', upper(dvrun)), 15, ' ') AS rut,
    {age_rounded_up("fecha_nacimiento")} AS age,
    lpad({format_masked_number("cupo_disp_compra", 8, 12, "$")}, 16, ' ') AS available,
    upper(nullif(nombre, '')) AS client_type
FROM tarjeta JOIN persona USING (numrun)
JOIN catalogo ON lista = 'tipo_cliente' AND codigo = cod_tipo_cliente
WHERE cupo_disp_compra >= (SELECT max(cupo_disp_compra) FROM tarjeta WHERE year(fecha_solic_tarjeta) = 2024)
ORDER BY age NULLS LAST, nro_tarjeta
"""

DOCTOR_REVENUE = f"""
WITH revenue AS (
    SELECT rut_med AS rut, sum(costo)::BIGINT AS total FROM bono_consulta WHERE year(fecha_bono) = 2024 GROUP BY 1
)
SELECT rut, concat({format_zero_padded_id("rut")}, '-', dv_run) AS rut_text,
    upper(concat(pnombre, ' ', apaterno, ' ', amaterno)) AS name,
    total, {format_masked_number("total", 9, 13, "$")} AS total_text,
    lpad({title_case("coalesce(nullif(nombre, ''), 'Sin Unidad')")}, 35, ' ') AS unit
FROM empleado JOIN revenue USING (rut) LEFT JOIN catalogo ON lista = 'unidad' AND codigo = uni_id
WHERE car_id NOT IN (100, 500, 600)
ORDER BY total NULLS LAST, rut
"""

UNPAID_BY_SPECIALTY = f"""
WITH losses AS (
    SELECT nullif(nombre, '') AS nombre, count(*) AS vouchers, sum(costo)::BIGINT AS loss,
        min(fecha_bono) AS earliest, max(fecha_bono) AS latest
    FROM bono_consulta ANTI JOIN pago USING (id_bono)
    JOIN catalogo ON lista = 'especialidad' AND codigo = esp_id
    GROUP BY 1
)
SELECT nombre, upper(nombre) AS specialty, vouchers, loss,
    lpad({format_masked_number("loss", 9, 13, "$")}, 15, ' ') AS loss_text,
    strftime(earliest, '%d-%m-%Y') AS oldest,
    if(latest >= DATE '2024-01-01', 'COBRABLE', 'INCOBRABLE') AS status
FROM losses
ORDER BY vouchers, loss_text DESC NULLS FIRST, nombre NULLS LAST
"""

PATIENT_USAGE = f"""
WITH last_year AS (SELECT count(*) AS visits FROM bono_consulta WHERE year(fecha_bono) = 2024 GROUP BY pac_run)
SELECT * FROM (
    SELECT 2025 AS annio_calculo, numrun AS pac_run, nullif(dvrun, '') AS dv_run,
        {age_rounded_up("fecha_nacimiento")} AS edad,
        count(b.id_bono) AS cantidad_bonos, coalesce(sum(b.costo), 0)::BIGINT AS monto_total_bonos,
        coalesce(upper(nullif(insurer.nombre, '')), 'Sin Sistema') AS sistema_salud
    FROM persona
    JOIN catalogo cover ON cover.lista = 'salud' AND cover.codigo = sal_id
    JOIN catalogo insurer ON insurer.lista = 'sistema_salud' AND insurer.codigo = cover.cod_padre
    LEFT JOIN (FROM bono_consulta WHERE year(fecha_bono) = 2025) b ON b.pac_run = numrun
    WHERE insurer.sigla NOT IN ('', 'I', 'CP')
    GROUP BY ALL
)
WHERE cantidad_bonos <= (SELECT {rounded_mean("visits")} FROM last_year)
ORDER BY cantidad_bonos, edad DESC NULLS FIRST, pac_run
"""

AFTER_HOURS_COSTS = f"""
SELECT id_bono, concat(lpad({format_masked_number("pac_run", 8, 11)}, 15, ' '), '-', dvrun) AS rut,
    upper(concat(appaterno, ' ', apmaterno, ' ', pnombre)) AS name,
    if(nombre <> '', {title_case("nombre")}, 'Sin sistema de salud') AS health_plan,
    lpad({format_masked_number("costo", 5, 8, "$")}, 25, ' ') AS cost_text,
    hr_consulta, strftime(fecha_bono, '%d/%m/%y') AS visit_date,
    round(costo * CASE WHEN costo > 25000 THEN 1.20 WHEN costo >= 15000 THEN 1.15 ELSE 1 END)::BIGINT AS new_cost
FROM bono_consulta JOIN persona ON numrun = pac_run JOIN catalogo ON lista = 'salud' AND codigo = sal_id
WHERE year(fecha_bono) = 2024 AND {minute_of_day("hr_consulta")} > 17 * 60 + 15
    AND (codigo BETWEEN 10 AND 40 OR codigo BETWEEN 50 AND 100)
ORDER BY visit_date DESC, rut, id_bono
"""

DOCTOR_RAISE = f"""
SELECT rut, concat(lpad({format_zero_padded_id("rut")}, 15, ' '), '-', dv_run) AS rut_text,
    nombre AS position_name,
    lpad({format_masked_number("coalesce(sueldo, 0)", 8, 11)}, 20, ' ') AS salary,
    lpad({format_masked_number("coalesce(sueldo, 0) * 1.15", 8, 11)}, 20, ' ') AS raised_salary
FROM empleado JOIN catalogo ON lista = 'cargo' AND codigo = car_id
WHERE contains(upper(nombre), 'ATENCIÓN')
ORDER BY raised_salary DESC, rut
"""

DEBTOR_ANALYSIS = f"""
WITH dues AS (
    SELECT numrun, count(DISTINCT nro_cuota) AS instalments, {rounded_mean("valor_cuota")} AS mean_value,
        min(fecha_venc_cuota) AS oldest, max(cupo_disp_compra) AS top_limit
    FROM cuota JOIN tarjeta USING (nro_tarjeta)
    WHERE year(fecha_venc_cuota) = 2024
    GROUP BY numrun
), card_means AS (
    SELECT avg(valor_cuota) AS card_mean FROM cuota SEMI JOIN tarjeta USING (nro_tarjeta) GROUP BY nro_tarjeta
)
SELECT numrun, concat({format_masked_number("numrun", 8, 11)}, '-', dvrun) AS rut,
    {title_case("concat(pnombre, ' ', appaterno, ' ', apmaterno)")} AS name,
    instalments, mean_value, strftime(oldest, '%d-%m-%Y') AS oldest_due,
    coalesce(telefono::VARCHAR, 'Sin Información') AS phone,
    upper(nullif(nombre, '')) AS occupation, top_limit
FROM dues JOIN persona USING (numrun) JOIN catalogo ON lista = 'ocupacion' AND codigo = cod_ocupacion
WHERE codigo NOT IN (3, 8, 9) AND mean_value < (SELECT max(card_mean) FROM card_means)
ORDER BY instalments, top_limit NULLS LAST, numrun
"""

ANALYSED_PURCHASES = """
SELECT transaccion.*, nombre,
    round(monto_total_transaccion * CASE WHEN monto_total_transaccion <= 300000 THEN 1.05
        WHEN monto_total_transaccion <= 500000 THEN 1.07 ELSE 1 END)::BIGINT AS monto_reajustado
FROM transaccion JOIN catalogo ON lista = 'sucursal' AND codigo = id_sucursal
WHERE monto_total_transaccion >= 200000 AND regexp_matches(nombre, '^[Aa]')
"""

CARD_TRANSACTIONS = f"""
SELECT row_number() OVER (
    ORDER BY nro_tarjeta, monto_total_transa, total_cuotas, fecha_transaccion, direccion) AS num_analisis, *
FROM (
    SELECT nro_tarjeta, total_cuotas_transaccion AS total_cuotas, monto_total_transaccion AS monto_total_transa,
        strftime(fecha_transaccion, '%d/%m/%Y') AS fecha_transaccion, {title_case("nombre")} AS direccion,
        monto_reajustado
    FROM ({ANALYSED_PURCHASES})
)
"""
