"""Retail reports: invoices, client credit and inventory."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.bands import Band, lookup_band, decoded
from cuadra.functions.columns import desc_nulls_first
from cuadra.functions.dates import in_last_year
from cuadra.functions.masks import (
    format_decimal_comma,
    long_date,
    money,
    format_national_id,
    right_align,
)
from cuadra.functions.numbers import Number, multiply_exact, widen_to_decimal
from cuadra.functions.text import (
    empty_as_null,
    spaced,
    text_after,
    text_or_default,
    title_case,
)
from cuadra.policy import get_run_date
from cuadra.sources.extracts import read_extract

# Labels for invoice net amount bands and payment method codes.
NET_AMOUNT_BANDS = (Band(0, 50_000, "BAJO"), Band(50_001, 100_000, "MEDIO"))
DEFAULT_NET_AMOUNT_LABEL = "ALTO"
PAYMENT_LABELS = {1: "EFECTIVO", 2: "TARJETA DEBITO", 3: "TARJETA CREDITO"}
DEFAULT_PAYMENT_LABEL = "CHEQUE"

# Upper bounds on credit utilization for good standing (exclusive) and fair standing (inclusive).
GOOD_CREDIT_UTILIZATION = Decimal("0.5")
FAIR_CREDIT_UTILIZATION = Decimal("0.8")

# Products with stock above the threshold are offered at their unit price times this factor.
DISCOUNT_STOCK_THRESHOLD = 80
DISCOUNT_PRICE_FACTOR = Decimal("0.9")


def get_last_year_invoices(invoices: DataFrame, as_of: date) -> DataFrame:
    """Return last year's invoices, newest first, with their net amount band and payment method."""
    return (
        invoices.filter(in_last_year("fecha", as_of))
        .orderBy(desc_nulls_first("fecha"), desc_nulls_first("neto"), "numfactura")
        .select(
            "numfactura",
            long_date("fecha").alias("issued"),
            right_align("rutcliente", 10, "0").alias("client"),
            money("neto", 7).alias("net"),
            money("iva", 7).alias("vat"),
            money("total", 7).alias("total"),
            lookup_band("neto", NET_AMOUNT_BANDS, DEFAULT_NET_AMOUNT_LABEL).alias(
                "band"
            ),
            decoded("codpago", PAYMENT_LABELS, DEFAULT_PAYMENT_LABEL).alias("payment"),
        )
    )


def credit_status(clients: DataFrame) -> DataFrame:
    """Return the credit standing and contact details of active clients with credit, sorted by name."""
    name = spaced("pnombre", "appaterno")
    has_email = F.isnotnull(empty_as_null("email"))
    return (
        clients.filter((F.col("estado") == "A") & (F.col("credito") > 0))
        .orderBy(name, "numrun")
        .select(
            "numrun",
            F.rtrim(right_align(format_national_id("numrun", "dvrun"), 12, "*")).alias(
                "rut"
            ),
            title_case(name).alias("name"),
            text_or_default("telefono", "Sin telefono").alias("phone"),
            text_or_default("cod_comuna", "Sin comuna").alias("district"),
            "estado",
            _credit_status(
                widen_to_decimal("saldo"), widen_to_decimal("credito")
            ).alias("standing"),
            F.when(has_email, text_after("email", "@"))
            .otherwise("Correo no registrado")
            .alias("mail_domain"),
        )
    )


def _credit_status(balance: Column, credit_limit: Column) -> Column:
    """Label credit utilization as good (with available credit), fair (with balance owed) or critical.

    Multiplying instead of dividing keeps the threshold comparisons exact.
    """

    def format_status(label: str, amount: Column) -> Column:
        return F.concat(F.lit(f"{label} ("), money(amount, 7, ","), F.lit(")"))

    return (
        F.when(
            balance < multiply_exact(credit_limit, GOOD_CREDIT_UTILIZATION),
            format_status("BUENO", credit_limit - balance),
        )
        .when(
            balance <= multiply_exact(credit_limit, FAIR_CREDIT_UTILIZATION),
            format_status("REGULAR", balance),
        )
        .otherwise("CRITICO")
    )


def stock_alerts(
    products: DataFrame, keyword: str, exchange_rate: Number, low: int, high: int
) -> DataFrame:
    """Return imported products matching a keyword, with their cost in pesos, stock alert and offer price."""
    cost = F.col("valorcompradolar")
    stock = F.col("totalstock")

    def format_price(amount: Column, currency: str, width: int) -> Column:
        return right_align(
            text_or_default(F.concat(amount, F.lit(f" {currency}")), "Sin registro"),
            width,
        )

    alert = (
        F.when(stock.isNull(), "Sin datos")
        .when(stock < low, "¡ALERTA stock muy bajo!")
        .when(stock <= high, "¡Reabastecer pronto!")
        .otherwise("OK")
    )
    is_on_offer = (stock > DISCOUNT_STOCK_THRESHOLD) & cost.isNotNull()
    offer = F.when(
        is_on_offer, money(multiply_exact("vunitario", DISCOUNT_PRICE_FACTOR), 7, ",")
    ).otherwise("N/A")
    return (
        products.filter(
            F.lower("descripcion").contains(keyword.lower())
            & F.col("procedencia").isin("i", "I")
        )
        .orderBy(desc_nulls_first("codproducto"))
        .select(
            "codproducto",
            title_case("descripcion").alias("description"),
            format_price(format_decimal_comma(cost, 4), "USD", 16).alias("usd"),
            format_price(
                money(multiply_exact(cost, exchange_rate), 7), "PESOS", 17
            ).alias("pesos"),
            right_align(text_or_default(stock, "Sin datos"), 7).alias("stock_text"),
            alert.alias("alert"),
            right_align(offer, 15).alias("offer"),
        )
    )


def run_invoices_last_year(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report last year's invoices, formatted for printing."""
    return get_last_year_invoices(
        read_extract(spark, data_dir, "factura"), as_of or get_run_date()
    )


def run_credit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify active clients by credit utilization."""
    return credit_status(read_extract(spark, data_dir, "persona"))


def run_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    keyword: str,
    exchange_rate: Decimal,
    low: int,
    high: int,
) -> DataFrame:
    """Report stock alerts and offer prices for imported products matching a keyword."""
    return stock_alerts(
        read_extract(spark, data_dir, "producto"), keyword, exchange_rate, low, high
    )
