"""Validate the raw extracts against their tables' integrity constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.checks import (
    find_key_violations,
    find_missing_parents,
    find_missing_values,
    find_orphan_rows,
    find_duplicate_values,
    value_counts,
    find_violations,
)
from cuadra.operators.joins import union_by_name, with_match_flag
from cuadra.policy import (
    CHECK_DIGITS,
    MAXIMUM_PRICE,
    MINIMUM_PRICE,
    MINIMUM_SALARY,
    ORDER_STATES,
    PAYMENT_METHODS,
)
from cuadra.schema.rules import ForeignKey, InRange, OneOf
from cuadra.sources.extracts import Extracts, read_extract, get_row_id_column

REQUIRED_COLUMNS = {
    "persona": ("dvrun", "pnombre", "appaterno", "cod_comuna"),
    "empleado": ("pnombre", "apaterno", "sueldo"),
    "mantencion": ("cod_sucursal", "rut_mecanico"),
    "pago": ("id_bono", "fecha_pago", "monto"),
}
INSTALMENT_KEY = ("nro_tarjeta", "nro_transaccion", "nro_cuota")
UNIQUE_CONTACT_COLUMNS = ("email", "telefono")

# Each rule is paired with the extract it applies to.
DOMAIN_RULES = (
    ("persona", OneOf("persona.dvrun", "dvrun", CHECK_DIGITS)),
    ("empleado", OneOf("empleado.dv_run", "dv_run", CHECK_DIGITS)),
    ("mantencion", OneOf("mantencion.estado", "estado", ORDER_STATES)),
    ("pago", OneOf("pago.metodo_pago", "metodo_pago", PAYMENT_METHODS)),
)
RANGE_RULES = (
    ("empleado", InRange("salary", "sueldo", at_least=MINIMUM_SALARY)),
    ("pago", InRange("payment", "monto", above=0)),
    (
        "bono_consulta",
        InRange("price", "costo", at_least=MINIMUM_PRICE, at_most=MAXIMUM_PRICE),
    ),
)
CARD_FOREIGN_KEYS = (
    ("tarjeta", ForeignKey("tarjeta.numrun", "numrun", "persona", "numrun")),
    (
        "transaccion",
        ForeignKey("transaccion.nro_tarjeta", "nro_tarjeta", "tarjeta", "nro_tarjeta"),
    ),
    ("cuota", ForeignKey("cuota.nro_tarjeta", "nro_tarjeta", "tarjeta", "nro_tarjeta")),
)
CLINIC_FOREIGN_KEYS = (
    (
        "bono_consulta",
        ForeignKey("bono_consulta.pac_run", "pac_run", "persona", "numrun"),
    ),
    (
        "bono_consulta",
        ForeignKey("bono_consulta.rut_med", "rut_med", "empleado", "rut"),
    ),
    ("pago", ForeignKey("pago.id_bono", "id_bono", "bono_consulta", "id_bono")),
)
ORDER_FOREIGN_KEY = ForeignKey(
    "order",
    ("mantencion_num", "cod_sucursal"),
    "mantencion",
    ("num_mantencion", "cod_sucursal"),
)
SUPERVISOR_FOREIGN_KEY = ForeignKey("supervisor", "rut_supervisor", "empleado", "rut")


def run_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or empty required values in the client, employee, order and payment extracts."""
    extracts = Extracts(spark, data_dir)
    return union_by_name(
        find_missing_values(extracts[table], get_row_id_column(table), columns).select(
            F.lit(table).alias("source_table"), "*"
        )
        for table, columns in REQUIRED_COLUMNS.items()
    )


def run_instalment_key_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate instalment keys, distinguishing exact duplicates from conflicting rows."""
    return find_key_violations(read_extract(spark, data_dir, "cuota"), INSTALMENT_KEY)


def run_shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses and phone numbers shared by more than one person."""
    people = read_extract(spark, data_dir, "persona")
    contact_strings = people.select(
        "numrun", *(F.col(column).cast("string") for column in UNIQUE_CONTACT_COLUMNS)
    )
    contacts = contact_strings.unpivot(
        "numrun", UNIQUE_CONTACT_COLUMNS, "column_name", "shared_value"
    )
    duplicates = find_duplicate_values(
        contacts, ["column_name", "shared_value"], F.min("numrun").alias("first_numrun")
    )
    return duplicates.withColumnRenamed("row_count", "holders")


def run_missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key violations in the card and clinic tables, with a row count per missing key."""
    extracts = Extracts(spark, data_dir)
    return union_by_name(
        find_missing_parents(extracts[table], rule, extracts[rule.parent])
        .toDF("missing_key", "row_count")
        .select(F.lit(rule.name).alias("child_column"), "*")
        for table, rule in (*CARD_FOREIGN_KEYS, *CLINIC_FOREIGN_KEYS)
    )


def run_orphan_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service lines with no matching order, classified as wrong branch or unknown order number."""
    extracts = Extracts(spark, data_dir)
    orders = extracts["mantencion"]
    orphans = find_orphan_rows(extracts["detalle_servicio"], ORDER_FOREIGN_KEY, orders)
    order_numbers = orders.select(F.col("num_mantencion").alias("mantencion_num"))
    problem = F.when(F.col("number_exists"), "wrong_branch").otherwise("unknown_order")
    return with_match_flag(
        orphans, order_numbers, "mantencion_num", "number_exists"
    ).select("nro_linea", "mantencion_num", "cod_sucursal", problem.alias("problem"))


def run_unknown_supervisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose supervisor is missing from the employee table."""
    employees = read_extract(spark, data_dir, "empleado")
    return find_orphan_rows(employees, SUPERVISOR_FOREIGN_KEY, employees).select(
        "rut", "rut_supervisor"
    )


def run_unlisted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid check digits, order states and payment methods, with a row count per value."""
    extracts = Extracts(spark, data_dir)
    return union_by_name(
        value_counts(
            find_violations(extracts[table], rule),
            rule.columns,
            F.min(get_row_id_column(table)),
        )
        .toDF("bad_value", "row_count", "first_row_id")
        .select(F.lit(rule.name).alias("checked_column"), "*")
        for table, rule in DOMAIN_RULES
    )


def run_amounts_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salaries below the minimum, non-positive payments and out-of-range prices."""
    extracts = Extracts(spark, data_dir)

    def find_range_violations(table: str, rule: InRange) -> DataFrame:
        amount = F.col(*rule.columns)
        return find_violations(extracts[table], rule).select(
            F.lit(rule.name).alias("rule_name"),
            F.col(get_row_id_column(table)).alias("row_id"),
            amount.cast("decimal(21,2)").alias("amount"),
            F.when(rule.too_high(amount), "high").otherwise("low").alias("side"),
        )

    return union_by_name(
        find_range_violations(table, rule) for table, rule in RANGE_RULES
    ).distinct()
