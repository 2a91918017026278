"""Independent DuckDB SQL implementations of the audits, used as reference queries in tests."""

from cuadra.functions.duckdb_sql import ascii_lower, shift_months

MISSING_VALUES = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS source_table, {row_id} AS row_id, '{column}' AS column_name
    FROM {table} WHERE coalesce({column}::VARCHAR, '') = ''"""
    for table, row_id, columns in [
        ("persona", "numrun", ["dvrun", "pnombre", "appaterno", "cod_comuna"]),
        ("empleado", "rut", ["pnombre", "apaterno", "sueldo"]),
        ("mantencion", "nro_linea", ["cod_sucursal", "rut_mecanico"]),
        ("pago", "nro_linea", ["id_bono", "fecha_pago", "monto"]),
    ]
    for column in columns
)

INSTALMENT_KEY_PROBLEMS = """
SELECT nro_tarjeta, nro_transaccion, nro_cuota, count(*) AS row_count,
    count(DISTINCT {due: fecha_venc_cuota, amount: valor_cuota}) AS versions,
    CASE WHEN nro_tarjeta IS NULL OR nro_transaccion IS NULL OR nro_cuota IS NULL THEN 'null_key'
        WHEN versions > 1 THEN 'conflict' ELSE 'copies' END AS problem
FROM cuota
GROUP BY 1, 2, 3
HAVING row_count > 1 OR problem = 'null_key'
"""

SHARED_CONTACTS = """
SELECT 'email' AS column_name, email AS shared_value, count(*) AS holders, min(numrun) AS first_numrun
FROM persona WHERE email <> '' GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'telefono', telefono::VARCHAR, count(*), min(numrun)
FROM persona WHERE telefono IS NOT NULL GROUP BY telefono HAVING count(*) > 1
"""

MISSING_PARENTS = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_column, {child} AS missing_key, count(*) AS row_count
    FROM {child.split(".")[0]}
    WHERE {child} IS NOT NULL AND NOT EXISTS (FROM {parent.split(".")[0]} WHERE {parent} = {child})
    GROUP BY {child}"""
    for child, parent in [
        ("tarjeta.numrun", "persona.numrun"),
        ("bono_consulta.pac_run", "persona.numrun"),
        ("transaccion.nro_tarjeta", "tarjeta.nro_tarjeta"),
        ("cuota.nro_tarjeta", "tarjeta.nro_tarjeta"),
        ("bono_consulta.rut_med", "empleado.rut"),
        ("pago.id_bono", "bono_consulta.id_bono"),
    ]
)

ORPHAN_SERVICE_LINES = """
SELECT nro_linea, mantencion_num, cod_sucursal,
    if(EXISTS (FROM mantencion WHERE num_mantencion = mantencion_num), 'wrong_branch', 'unknown_order') AS problem
FROM detalle_servicio d
WHERE mantencion_num IS NOT NULL AND cod_sucursal <> ''
    AND NOT EXISTS (FROM mantencion m WHERE num_mantencion = mantencion_num AND m.cod_sucursal = d.cod_sucursal)
"""

UNKNOWN_SUPERVISORS = """
SELECT rut, rut_supervisor FROM empleado WHERE rut_supervisor NOT IN (SELECT rut FROM empleado)
"""

UNLISTED_VALUES = "\nUNION ALL\n".join(
    f"""SELECT '{table}.{column}' AS checked_column, {column} AS bad_value, count(*) AS row_count,
        min({row_id}) AS first_row_id
    FROM {table} WHERE NOT regexp_full_match({column}, '|{allowed}') GROUP BY {column}"""
    for table, row_id, column, allowed in [
        ("persona", "numrun", "dvrun", "[0-9K]"),
        ("empleado", "rut", "dv_run", "[0-9K]"),
        ("mantencion", "nro_linea", "estado", "Reserva|Ingresado|Entregado|Anulado"),
        ("pago", "nro_linea", "metodo_pago", "EFECTIVO|TARJETA|TRANSFERENCIA"),
    ]
)

AMOUNTS_OUT_OF_RANGE = """
SELECT 'salary' AS rule_name, rut AS row_id, sueldo::DECIMAL(21, 2) AS amount, 'low' AS side
FROM empleado WHERE sueldo < 510000
UNION SELECT 'payment', nro_linea, monto, 'low' FROM pago WHERE monto <= 0
UNION SELECT 'price', id_bono, costo, if(costo < 1000, 'low', 'high')
FROM bono_consulta WHERE costo NOT BETWEEN 1000 AND 2000000
"""

UNRECONCILED_PURCHASES = """
WITH found AS (
    SELECT nro_transaccion, count(*) AS n, sum(valor_cuota)::BIGINT AS total
    FROM (SELECT DISTINCT * FROM cuota) WHERE nro_transaccion IS NOT NULL GROUP BY 1
)
SELECT nro_transaccion, total_cuotas_transaccion AS expected_count, coalesce(n, 0) AS found_count,
    monto_total_transaccion AS expected_amount, coalesce(total, 0) AS found_amount,
    CASE WHEN fecha_carga IS NULL THEN 'no_purchase' WHEN expected_count <> found_count THEN 'count'
        WHEN n > 0 AND expected_amount <> found_amount THEN 'amount' END AS problem
FROM (SELECT DISTINCT * FROM transaccion) FULL JOIN found USING (nro_transaccion)
WHERE problem IS NOT NULL
"""

MISDATED_INSTALMENTS = f"""
SELECT c.nro_tarjeta, nro_transaccion, nro_cuota, fecha_venc_cuota,
    {shift_months("fecha_transaccion::DATE", "nro_cuota")} AS expected_due,
    (fecha_venc_cuota - expected_due)::INTEGER AS days_off
FROM (SELECT DISTINCT * FROM cuota WHERE nro_cuota BETWEEN 1 AND 999) c
JOIN (SELECT DISTINCT * FROM transaccion WHERE fecha_transaccion IS NOT NULL) USING (nro_transaccion)
WHERE fecha_venc_cuota IS DISTINCT FROM expected_due
"""

_GRANTS = """
grants AS (
    SELECT upper(beneficiario) AS holder, upper(nullif(rol, '')) AS granted,
        upper(nullif(privilegio, '')) AS privilegio, upper(nullif(objeto, '')) AS objeto, con_opcion
    FROM permiso WHERE beneficiario <> ''
), to_users AS (FROM grants g WHERE NOT EXISTS (FROM grants r WHERE r.granted = g.holder))
"""

EFFECTIVE_PRIVILEGES = f"""
WITH {_GRANTS}, held AS (
    SELECT holder, privilegio, objeto, NULL AS via, con_opcion FROM to_users
    UNION ALL
    SELECT u.holder, r.privilegio, r.objeto, r.holder, false FROM to_users u JOIN grants r ON r.holder = u.granted
)
SELECT holder AS user_name, privilegio, objeto, bool_or(via IS NULL) AS is_direct,
    count(DISTINCT via) AS role_count, bool_or(con_opcion IS TRUE) AS grantable
FROM held WHERE privilegio IS NOT NULL GROUP BY ALL
"""

NESTED_ROLES = f"""
WITH RECURSIVE {_GRANTS}, held(user_name, role_name, hops) USING KEY (user_name, role_name) AS (
    SELECT DISTINCT holder, granted, 1 FROM to_users WHERE granted IS NOT NULL
    UNION ALL
    SELECT DISTINCT h.user_name, g.granted, h.hops + 1
    FROM held h JOIN grants g ON g.holder = h.role_name AND g.granted IS NOT NULL
    ANTI JOIN recurring.held known ON known.user_name = h.user_name AND known.role_name = g.granted
)
SELECT * FROM held
"""

SUPERVISOR_PAIRS = """
above(rut, boss) AS (
    SELECT rut, rut_supervisor FROM empleado WHERE rut_supervisor IN (SELECT rut FROM empleado)
    UNION
    SELECT a.rut, e.rut_supervisor FROM above a JOIN empleado e ON e.rut = a.boss
    WHERE e.rut_supervisor IN (SELECT rut FROM empleado)
)
"""

SUPERVISOR_CHAINS = f"""
WITH RECURSIVE {SUPERVISOR_PAIRS}, downward(rut, top_rut, depth, missing_supervisor) AS (
    SELECT rut, rut, 0, rut_supervisor FROM empleado e
    WHERE NOT EXISTS (FROM empleado s WHERE s.rut = e.rut_supervisor)
    UNION ALL
    SELECT e.rut, top_rut, depth + 1, missing_supervisor FROM downward d JOIN empleado e ON e.rut_supervisor = d.rut
)
SELECT rut,
    CASE WHEN missing_supervisor IS NOT NULL THEN 'orphaned' WHEN top_rut IS NOT NULL THEN 'rooted'
        WHEN rut IN (SELECT rut FROM above WHERE rut = boss) THEN 'in_cycle' ELSE 'under_cycle' END AS status,
    top_rut, depth, missing_supervisor
FROM empleado LEFT JOIN downward USING (rut)
"""

CONTACT_CLUSTERS = f"""
WITH RECURSIVE contacts AS (
    SELECT numrun, 'phone ' || telefono AS contact FROM persona
    UNION ALL
    SELECT numrun, 'mail ' || nullif({ascii_lower("regexp_replace(email, '^ +| +$', '', 'g')")}, '') FROM persona
), links AS (
    SELECT numrun, min(numrun) OVER (PARTITION BY contact) AS other FROM contacts WHERE contact IS NOT NULL
), edges AS (
    FROM links UNION SELECT other, numrun FROM links
), reached(numrun, origin) AS (
    SELECT other, other FROM links
    UNION
    SELECT other, origin FROM reached JOIN edges USING (numrun) WHERE other > origin
)
SELECT numrun, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY numrun
QUALIFY cluster_size > 1
"""

HEAVY_JOIN_KEYS = "\nUNION ALL\n".join(
    f"""SELECT '{table}.{column}' AS key_column, {column} AS key_value, count(*) AS estimated_rows,
        (SELECT count({column}) FROM {table}) AS total_rows
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
    HAVING 100 * count(*) >= (SELECT count({column}) FROM {table})"""
    for table, column in [
        ("cuota", "nro_tarjeta"),
        ("transaccion", "id_sucursal"),
        ("bono_consulta", "rut_med"),
    ]
)
