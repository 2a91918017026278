"""Debtor analysis report: last year's instalments per cardholder."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import ascending
from cuadra.functions.dates import in_last_year
from cuadra.functions.masks import grouped, format_national_id, format_numeric_date
from cuadra.functions.numbers import divide_ceiling, divide_rounded, widen_to_decimal
from cuadra.functions.text import empty_as_null, spaced, text_or_default, title_case
from cuadra.policy import NO_PHONE, get_run_date
from cuadra.sources.extracts import Extracts
from cuadra.sources.views import publish_view, build_select_list, column_to_sql

# Occupation codes excluded from the analysis.
EXCLUDED_OCCUPATIONS = (3, 8, 9)

DEBTOR_VIEW = "vw_analisis_deudores_periodo"
DEBTOR_SOURCES = ("persona", "tarjeta", "cuota", "catalogo")


def debtor_analysis(
    people: str,
    cards: str,
    instalments: str | Sequence[str],
    catalog: str,
    as_of: date,
    excluded: Sequence[int] = EXCLUDED_OCCUPATIONS,
) -> str:
    """Build the SQL query for cardholders whose mean instalment last year is below the highest all-time card mean.

    Instalments are scanned once and pre-aggregated by card before any join, so cards with many
    instalments don't cause join skew. `instalments` is either one table name or several with
    disjoint sets of cards, such as the buckets of a bucketed table.
    """
    instalment_tables = [instalments] if isinstance(instalments, str) else instalments
    sum_and_count = F.sum("total"), F.sum("valued")
    select_list = build_select_list(
        numrun=F.col("numrun"),
        rut=format_national_id(grouped("numrun", 8), "dvrun"),
        name=title_case(spaced("pnombre", "appaterno", "apmaterno")),
        instalments=F.col("instalments"),
        mean_value=F.col("mean_value"),
        oldest_due=format_numeric_date("oldest_due"),
        phone=text_or_default("telefono", NO_PHONE),
        occupation=F.upper(empty_as_null("nombre")),
        top_limit=F.col("top_limit"),
    )
    # Spark reuses a shuffle exchange only when its consumers read the same rows and columns. So `per_card` reads
    # all of `card_dues`, and last year's rows are filtered on aggregates, which can't be pushed down to the scan.
    # The filter uses both `numbers` and `oldest` so that neither is pruned when only some view columns are selected.
    # Comparing with `mean_ceiling` is exact: an integer is below a mean if and only if it is below its ceiling.
    return f"""
        WITH card_dues AS ({" UNION ALL ".join(_card_instalment_totals_sql(table, cards, as_of) for table in instalment_tables)}),
        per_card AS (
            SELECT {column_to_sql(divide_ceiling(*sum_and_count))} AS mean_ceiling, bit_or(numbers) AS numbers, min(oldest) AS oldest
            FROM card_dues GROUP BY nro_tarjeta
        ),
        per_word AS (
            SELECT numrun, bit_or(numbers) AS numbers, sum(total) AS total, sum(valued) AS valued,
                min(oldest) AS oldest, max(cupo_disp_compra) AS top_limit
            FROM card_dues WHERE numbers IS NOT NULL AND {column_to_sql(in_last_year("oldest", as_of))} GROUP BY numrun, word
        ),
        per_holder AS (
            SELECT numrun, coalesce(sum(bit_count(numbers)), 0) AS instalments, min(oldest) AS oldest_due,
                {column_to_sql(divide_rounded(*sum_and_count))} AS mean_value, max(top_limit) AS top_limit
            FROM per_word GROUP BY numrun
        )
        SELECT {select_list}
        FROM per_holder JOIN {people} USING (numrun) JOIN {catalog} ON lista = 'ocupacion' AND codigo = cod_ocupacion
        WHERE {column_to_sql(~F.col("cod_ocupacion").isin(*excluded))}
            AND mean_value < (SELECT max(struct(*)).mean_ceiling FROM per_card)
    """


def _card_instalment_totals_sql(instalments: str, cards: str, as_of: date) -> str:
    """Build the SQL query that totals instalments per card, separately for last year and all other years.

    Last year's instalment numbers are encoded as a bitmap of 64-bit words. This gives an exact distinct
    count while shuffling one row per card and word instead of one per card and instalment number.
    """
    last_year_predicate = column_to_sql(in_last_year("fecha_venc_cuota", as_of))
    return f"""
        SELECT * FROM (
            SELECT nro_tarjeta, word,
                bit_or(if(in_year, coalesce(shiftleft(1L, int(nro_cuota & 63)), 0L), NULL)) AS numbers,
                sum({column_to_sql(widen_to_decimal("valor_cuota"))}) AS total, count(valor_cuota) AS valued,
                min(fecha_venc_cuota) AS oldest
            FROM (SELECT *, {last_year_predicate} AS in_year, if(in_year, nro_cuota >> 6, NULL) AS word FROM {instalments})
            GROUP BY nro_tarjeta, in_year, word
        ) JOIN {cards} USING (nro_tarjeta)
    """


def run_debtor_analysis(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Publish the debtor analysis view and return it sorted by instalment count and credit limit."""
    build_query = partial(debtor_analysis, as_of=as_of or get_run_date())
    view = publish_view(
        Extracts(spark, data_dir), DEBTOR_VIEW, build_query, *DEBTOR_SOURCES
    )
    return view.orderBy("instalments", ascending("top_limit"), "numrun")
