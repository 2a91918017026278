"""Load the staff table with a self-referencing supervisor foreign key, and assign surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.joins import union_by_name
from cuadra.operators.loading import (
    SUPPLIED_KEY,
    load_batch,
    load_batches,
    read_stored_and_quarantined,
)
from cuadra.operators.validation import (
    VIOLATIONS_COLUMN,
    CAUSE_COLUMN,
    Batch,
    breaks,
    rejected_parent,
)
from cuadra.policy import MINIMUM_SALARY
from cuadra.schema.fields import integer, text
from cuadra.schema.rules import ForeignKey, InRange, PrimaryKey, Required
from cuadra.schema.tables import IdentityColumn, TableSpec
from cuadra.sources.extracts import read_extract
from cuadra.sources.warehouse import Warehouse

# Start value and increment of the staff identity column.
FIRST_STAFF_KEY = 460
STAFF_KEY_STEP = 7

IDENTITY_MODES = ("by_default", "always")

STAFF = TableSpec(
    "mecanico",
    [
        integer("rut"),
        text("dv_run"),
        integer("cod_mecanico"),
        text("pnombre"),
        text("snombre"),
        text("apaterno"),
        text("amaterno"),
        integer("sueldo"),
        integer("bono_jefatura"),
        integer("monto_impuestos"),
        integer("rut_supervisor"),
        integer("car_id"),
        integer("uni_id"),
    ],
    [
        Required("required", ("pnombre", "apaterno", "sueldo")),
        InRange("salary", "sueldo", at_least=MINIMUM_SALARY),
        PrimaryKey("key", "rut"),
        ForeignKey("unknown_supervisor", "rut_supervisor", "mecanico", "rut"),
    ],
)


def build_keyed_staff_spec(mode: str) -> TableSpec:
    """Build a staff table spec whose identity key is generated `always`, or `by_default` when none is supplied."""
    identity = IdentityColumn(
        "staff_key", FIRST_STAFF_KEY, STAFF_KEY_STEP, always=mode == "always"
    )
    return TableSpec(
        f"staff_{mode}",
        [integer("staff_key"), *STAFF.fields],
        [PrimaryKey("key", "staff_key")],
        identity,
    )


def run_staff_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: str = "register",
) -> DataFrame:
    """Load all staff in one batch, cascading a supervisor's rejection to their direct and indirect reports."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.create(STAFF)
    load_batch(
        warehouse,
        STAFF.name,
        Batch(read_extract(spark, data_dir, "empleado"), "rut"),
        load,
    )
    outcome = (
        F.when(F.isnull(VIOLATIONS_COLUMN), "accepted")
        .when(breaks(rejected_parent("unknown_supervisor")), "supervisor_rejected")
        .otherwise(F.get(VIOLATIONS_COLUMN, 0))
    )
    all_staff_df = read_stored_and_quarantined(warehouse, STAFF.name)
    return all_staff_df.select(
        "rut", outcome.alias("outcome"), F.col(CAUSE_COLUMN).alias("cause_rut")
    )


def run_staff_keys(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: str = "register",
) -> DataFrame:
    """Assign staff identity keys in both modes: `by_default` accepts supplied keys and `always` rejects them."""
    warehouse = Warehouse(spark, warehouse_dir)
    staff = read_extract(spark, data_dir, "empleado").withColumn(
        "staff_key", F.col("cod_mecanico")
    )
    specs_by_mode = {mode: build_keyed_staff_spec(mode) for mode in IDENTITY_MODES}
    for spec in specs_by_mode.values():
        warehouse.create(spec)
    load_batches(
        warehouse,
        {spec.name: Batch(staff, "rut") for spec in specs_by_mode.values()},
        load,
    )
    status = (
        F.when(breaks(SUPPLIED_KEY), "refused")
        .when(breaks("key"), "collision")
        .when(F.isnull("cod_mecanico"), "generated")
        .otherwise("supplied")
    )
    outcome_columns = (
        F.when(status != "refused", F.col("staff_key")).alias("staff_key"),
        status.alias("status"),
    )
    return union_by_name(
        read_stored_and_quarantined(warehouse, spec.name).select(
            F.lit(mode).alias("identity_mode"), "rut", *outcome_columns
        )
        for mode, spec in specs_by_mode.items()
    )
