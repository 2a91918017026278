"""Business constants shared across jobs."""

import os
from datetime import date
from decimal import Decimal

from cuadra.functions.bands import Band

# Environment variable a scheduler sets so that all jobs in a run use the same date, e.g. 2025-09-15.
RUN_DATE_VARIABLE = "CUADRA_AS_OF"

# Branches number their work orders independently, so orders need a composite key.
ORDER_KEY = ("num_mantencion", "cod_sucursal")

# Allowed values of coded columns.
CHECK_DIGITS = ("0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "K")
ORDER_STATES = ("Reserva", "Ingresado", "Entregado", "Anulado")
PAYMENT_METHOD_CODES = {"EFECTIVO": 1, "TARJETA": 2, "TRANSFERENCIA": 3}
PAYMENT_METHODS = tuple(PAYMENT_METHOD_CODES)

# Bounds on salaries and prices, in pesos.
MINIMUM_SALARY = 510_000
MINIMUM_PRICE = 1_000
MAXIMUM_PRICE = 2_000_000

# Salary range eligible for the general raise, and the raise rate.
RAISE_RANGE = (600_000, 900_000)
RAISE_RATE = Decimal("0.05")

# Positions whose vouchers are excluded from doctor revenue.
NON_BILLING_POSITIONS = (100, 500, 600)

# Rates by purchase amount in the card analysis. Purchases below the lowest tier are excluded.
PURCHASE_TIERS = (
    Band(200_000, 300_000, Decimal("1.05")),
    Band(300_001, 500_000, Decimal("1.07")),
    Band(500_001, None, 1),
)

# Report placeholders for a missing phone number or health system.
NO_PHONE = "Sin Información"
NO_HEALTH_SYSTEM = "Sin Sistema"


def get_run_date() -> date:
    """Return the default job date: the run date from the environment if set, otherwise today."""
    env_date = os.environ.get(RUN_DATE_VARIABLE)
    return date.fromisoformat(env_date) if env_date else date.today()
