"""Listings of the people table (`persona`)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import desc_nulls_first
from cuadra.functions.dates import completed_years, started_years
from cuadra.functions.masks import grouped, format_national_id, zero_filled
from cuadra.functions.numbers import zero_if_null, widen_to_decimal
from cuadra.functions.text import (
    contains_ignore_case,
    empty_as_null,
    spaced,
    text_after,
    text_or_default,
    title_case,
)
from cuadra.operators.ordering import number_rows
from cuadra.policy import NO_HEALTH_SYSTEM, NO_PHONE, get_run_date
from cuadra.reports.clinic import UNBUDGETED_SYSTEMS
from cuadra.sources.extracts import Extracts, get_health_systems, read_extract


def _read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "persona")


def run_overdrawn_clients(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return active clients registered on or before `as_of` whose balance exceeds their credit limit."""
    as_of = as_of or get_run_date()
    is_active_client = (F.col("estado") == "A") & (F.col("fecha_inscripcion") <= as_of)
    overdrawn_df = _read_people(spark, data_dir).filter(
        is_active_client & (F.col("saldo") > F.col("credito"))
    )
    return overdrawn_df.select("numrun", "fecha_inscripcion", "credito", "saldo")


def run_postal_only_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people with a postal address but no phone number or email address."""
    has_no_phone_or_email = F.isnull("telefono") & F.isnull(empty_as_null("email"))
    has_address = F.isnotnull(empty_as_null("direccion"))
    return (
        _read_people(spark, data_dir)
        .filter(has_no_phone_or_email & has_address)
        .select("numrun", "direccion")
    )


def run_addresses_with_word(
    spark: SparkSession, data_dir: str, word: str = "ágora"
) -> DataFrame:
    """Return people whose address contains `word`, ignoring case."""
    return (
        _read_people(spark, data_dir)
        .filter(contains_ignore_case("direccion", word))
        .select("numrun", "direccion")
    )


def run_contact_sheet(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return each person's phone number, balance and registration date, filling missing values with defaults."""
    return _read_people(spark, data_dir).select(
        "numrun",
        text_or_default("telefono", NO_PHONE).alias("phone"),
        zero_if_null("saldo").alias("balance"),
        F.coalesce("fecha_inscripcion", F.lit(as_of or get_run_date())).alias(
            "client_since"
        ),
    )


def run_dialling_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null phone numbers and their district codes as strings, for systems that would corrupt long numbers."""
    with_phone_df = _read_people(spark, data_dir).dropna(subset=["telefono"])
    return with_phone_df.select(
        "numrun", *(F.col(name).cast("string") for name in ("telefono", "cod_comuna"))
    )


def run_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each person's four name columns without normalizing them."""
    full_name = spaced("pnombre", "snombre", "appaterno", "apmaterno")
    return _read_people(spark, data_dir).select("numrun", full_name.alias("name"))


def run_mailing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's name and address in title case."""
    name = title_case(spaced("pnombre", "appaterno"))
    address = title_case(empty_as_null("direccion"))
    return _read_people(spark, data_dir).select(
        "numrun", name.alias("name"), address.alias("address")
    )


def run_one_line_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's address with line breaks replaced by commas."""
    address = F.replace(empty_as_null("direccion"), F.lit("\n"), F.lit(", "))
    return _read_people(spark, data_dir).select("numrun", address.alias("address"))


def run_matching_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's uppercased surname and lowercased email as keys for matching against other datasets."""
    surname = F.upper(empty_as_null("appaterno"))
    email = F.lower(empty_as_null("email"))
    return _read_people(spark, data_dir).select(
        "numrun", surname.alias("surname"), email.alias("email")
    )


def run_trailing_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name and status values that have trailing spaces, along with their trimmed values."""
    columns = ["pnombre", "snombre", "appaterno", "apmaterno", "estado"]
    unpivoted_df = _read_people(spark, data_dir).unpivot(
        "numrun", columns, "column_name", "typed"
    )
    return unpivoted_df.filter(F.col("typed").endswith(" ")).withColumn(
        "trimmed", empty_as_null(F.rtrim("typed"))
    )


def run_mail_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by email domain."""
    return (
        _read_people(spark, data_dir)
        .groupBy(text_after("email", "@").alias("domain"))
        .agg(F.count("*").alias("people"))
    )


def run_national_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's national ID in the three formats used on forms: plain, dotted and zero-padded."""
    numbers_by_style = {
        "plain": F.col("numrun"),
        "dotted": grouped("numrun", 8),
        "zero_filled": zero_filled("numrun", 8),
    }
    formatted_ids = (
        format_national_id(number, "dvrun").alias(style)
        for style, number in numbers_by_style.items()
    )
    return _read_people(spark, data_dir).select("numrun", *formatted_ids)


def run_ages(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Everyone's age in completed years and, as the reports count it, in started years."""
    date_range = ("fecha_nacimiento", F.lit(as_of or get_run_date()))
    return _read_people(spark, data_dir).select(
        "numrun",
        completed_years(*date_range).alias("completed_years"),
        started_years(*date_range).alias("started_years"),
    )


def run_joiners_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by registration year."""
    by_year = _read_people(spark, data_dir).groupBy(
        F.year("fecha_inscripcion").alias("joining_year")
    )
    return by_year.agg(F.count("*").alias("people"))


def run_budgeted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients whose health system is known and covered by the clinic's budget."""
    extracts = Extracts(spark, data_dir)
    return (
        extracts["persona"]
        .join(get_health_systems(extracts["catalogo"]), "sal_id", "left")
        .filter(~F.col("sigla").isin(*UNBUDGETED_SYSTEMS))
        .select(
            "numrun",
            "sal_id",
            text_or_default("nombre", NO_HEALTH_SYSTEM).alias("health_system"),
        )
    )


def run_unused_credit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank people by unused credit descending, nulls first, omitting the amounts from the output."""
    sort_keys = [
        desc_nulls_first(widen_to_decimal("credito") - F.col("saldo")),
        "numrun",
    ]
    accounts_df = _read_people(spark, data_dir).select("numrun", "credito", "saldo")
    return number_rows(accounts_df, sort_keys, "place").select("place", "numrun")


def run_client_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each person's name and national ID, and assign row numbers ordered by the formatted strings."""
    formatted_df = _read_people(spark, data_dir).select(
        title_case(spaced("appaterno", "pnombre")).alias("name"),
        format_national_id(grouped("numrun", 8), "dvrun").alias("rut"),
    )
    return number_rows(formatted_df, formatted_df.columns, "place")
