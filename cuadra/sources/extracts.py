"""Raw extracts: one Parquet file or directory per table, read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.text import empty_as_null

# Explicit schemas avoid a schema inference job that reads Parquet footers before every query.
SCHEMAS = {
    "catalogo": "lista string, codigo bigint, sigla string, nombre string, cod_padre bigint",
    "persona": """
        numrun bigint, dvrun string, pnombre string, snombre string, appaterno string, apmaterno string,
        fecha_nacimiento date, fecha_inscripcion date, direccion string, cod_comuna bigint,
        telefono bigint, email string, cod_ocupacion bigint, cod_tipo_cliente bigint, sal_id bigint,
        estado string, credito bigint, saldo bigint""",
    "empleado": """
        rut bigint, dv_run string, cod_mecanico bigint, pnombre string, snombre string, apaterno string,
        amaterno string, sueldo bigint, bono_jefatura bigint, monto_impuestos bigint,
        rut_supervisor bigint, car_id bigint, uni_id bigint""",
    "tarjeta": "nro_tarjeta bigint, numrun bigint, fecha_solic_tarjeta date, cupo_disp_compra bigint",
    "transaccion": """
        nro_transaccion bigint, nro_tarjeta bigint, fecha_transaccion timestamp_ntz,
        monto_total_transaccion bigint, total_cuotas_transaccion bigint, id_sucursal bigint,
        fecha_carga date""",
    "cuota": """
        nro_tarjeta bigint, nro_transaccion bigint, nro_cuota bigint, fecha_venc_cuota date,
        valor_cuota bigint""",
    "bono_consulta": """
        id_bono bigint, pac_run bigint, rut_med bigint, esp_id bigint, fecha_bono date,
        hr_consulta string, costo bigint, fecha_carga date""",
    "pago": """
        nro_linea bigint, id_pago bigint, id_bono bigint, fecha_pago date, monto decimal(10,2),
        metodo_pago string, id_banco bigint, fecha_carga date""",
    "mantencion": """
        nro_linea bigint, num_mantencion bigint, cod_sucursal string, fecha_ingreso string,
        fecha_salida string, patente_auto string, rut_mecanico bigint, costo_total string, estado string""",
    "detalle_servicio": """
        nro_linea bigint, mantencion_num bigint, cod_servicio bigint, descripcion_serv bigint,
        cantidad bigint, cod_sucursal string""",
    "propiedad": """
        nro_propiedad bigint, direccion_propiedad string, id_tipo_propiedad string, id_comuna bigint,
        nro_dormitorios bigint, valor_arriendo bigint, valor_gasto_comun bigint, numrut_cli bigint,
        fecini_arriendo timestamp_ntz, fecter_arriendo timestamp_ntz""",
    "permiso": "beneficiario string, rol string, privilegio string, objeto string, con_opcion boolean",
    "catalogo_receta": "nro_linea bigint, lista string, codigo bigint, nombre string, id_region bigint",
    "medicamento": """
        id_medicamento bigint, nombre string, dosis_recomendada string, stock bigint, id_tipo_med bigint,
        precio_unitario decimal(10,2)""",
    "receta": """
        id_receta bigint, fecha_emision date, fecha_vencimiento date, observaciones string, rut_pac bigint,
        rut_med bigint, rut_digitador bigint, id_diagnostico bigint, id_tipo_receta bigint""",
    "carga_receta": """
        nro_linea bigint, tipo string, rut bigint, dv string, pnombre string, apellido string, telefono bigint,
        id_especialidad bigint, id_receta bigint, id_medicamento bigint, unidades_medicamento bigint,
        frecuencia_dosis string, dias_tratamiento bigint, id_pago bigint, fecha_pago date, monto decimal(10,2),
        metodo_pago string, id_banco bigint""",
    "tarifa": "codigo bigint, nombre string, costo bigint",
    "factura": """
        numfactura bigint, fecha timestamp_ntz, rutcliente string, neto bigint, iva bigint,
        total bigint, codpago bigint""",
    "producto": """
        codproducto bigint, descripcion string, valorcompradolar decimal(10,2), totalstock bigint,
        vunitario bigint, procedencia string""",
}


@dataclass(frozen=True)
class Extracts:
    """Reader for a directory that stores each extract as `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of the table's extract."""
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a single extract. A shortcut for jobs that need only one."""
    return Extracts(spark, data_dir)[table]


def get_row_id_column(table: str) -> str:
    """Return the name of an extract's first column, which audits and loads use as the row ID."""
    return SCHEMAS[table].split()[0]


def get_catalog_entries(catalog: DataFrame, list_name: str) -> DataFrame:
    """Return the rows of one code list in `catalogo`."""
    return catalog.filter(F.col("lista") == list_name)


def get_code_lookup(
    catalog: DataFrame, list_name: str, code_col: str, name_col: str = "nombre"
) -> DataFrame:
    """Return a code list as a two-column lookup table with join key `code_col`. Empty names become null."""
    return get_catalog_entries(catalog, list_name).select(
        F.col("codigo").alias(code_col), empty_as_null("nombre").alias(name_col)
    )


def get_health_systems(catalog: DataFrame) -> DataFrame:
    """Return the health system's `sigla` and `nombre` for each plan (`sal_id`) that belongs to one."""
    plans = get_catalog_entries(catalog, "salud").select(
        F.col("codigo").alias("sal_id"), "cod_padre"
    )
    systems = get_catalog_entries(catalog, "sistema_salud").select(
        F.col("codigo").alias("cod_padre"),
        empty_as_null("sigla").alias("sigla"),
        empty_as_null("nombre").alias("nombre"),
    )
    return plans.join(systems, "cod_padre").drop("cod_padre")
