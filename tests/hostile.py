"""Small source extracts with boundary values, nulls, duplicates and skewed keys.

All names, addresses and corrupted values are synthetic. The tables satisfy only the guarantees of
real extracts: the first column is non-null and unique, and rows that repeat an id are exact duplicates.
"""

import random
from datetime import date, datetime
from decimal import Decimal

NAMES = [
    None,
    "",
    " ",
    "ana",
    "ANA-LUZ",
    "d'oro",
    "Ñandú",
    "o| x",
    " josé  maría ",
    "2b",
    "e\u0301xito",
    "ü" * 45,
    "😀z",
]
CHECK_DIGITS = [None, "", "k", "K ", "10", *"0123456789K" * 2]
ADDRESSES = [
    None,
    "",
    " ",
    "alameda 1",
    "Ágora 2",
    " Av. 3",
    'a;"b";c',
    "uno\ndos",
    "uno\r\ndos\r",
    "c:\\b\\",
    '\\"',
    '"',
    '""',
    "#1",
    "\tx\t",
    "null",
    "a" * 5000,
]
EMAILS = [
    None,
    "",
    " ",
    "a@b.example",
    "A@B.example",
    " a@b.example ",
    "Ñ@b",
    "ñ@b",
    "sin",
    "fin@",
    "x@y@z",
    "\ta@b",
]
DATES = [
    None,
    date(2020, 2, 29),
    date(2022, 9, 15),
    date(2023, 1, 31),
    date(2023, 2, 28),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 3, 31),
    date(2024, 9, 14),
    date(2024, 9, 15),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 6, 16),
    date(2025, 6, 17),
    date(2025, 8, 15),
    date(2025, 8, 16),
    date(2025, 9, 14),
    date(2025, 9, 15),
    date(2026, 9, 16),
]
EXTREME_DATES = [
    date(1, 1, 1),
    date(987, 6, 5),
    date(1582, 10, 10),
    date(1900, 1, 1),
    date(9999, 11, 30),
]
LOAD_DATES = [
    date(2022, 5, 5),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
TIMESTAMPS = [
    None,
    datetime(1995, 1, 1),
    datetime(2015, 9, 15, 18),
    datetime(2016, 2, 29, 12),
    datetime(2020, 9, 16),
    datetime(2021, 2, 28),
    datetime(2023, 2, 28, 9),
    datetime(2023, 9, 3, 0, 30),
    datetime(2024, 1, 30, 23, 59, 59),
    datetime(2024, 1, 31),
    datetime(2024, 1, 31, 8),
    datetime(2024, 9, 14, 12),
    datetime(2024, 9, 15),
    datetime(2024, 9, 14, 23, 59, 59, 999999),
]
RAW_DATE_STRINGS = [
    None,
    "",
    "1-2-2024",
    "01-02-2024",
    "15-02-2024",
    "29-02-2024",
    "3-3-2024",
    "29-02-2023",
    "31-04-2024",
    "00-01-2024",
    "01-01-0000",
    "01-01-0001",
    "2024-02-01",
    "1-2-24",
    " 1-2-2024",
    "1-2-2024\n",
    "١-2-2024",
    "luego",
]
RAW_COST_STRINGS = [
    None,
    "",
    "0",
    "-0.4",
    "-2.5",
    "2.5",
    "007",
    "1.",
    ".5",
    "+1",
    "1e5",
    " 1",
    "1\n",
    "9999999999.49",
    "9999999999.5",
    "0." + "4" + "9" * 50,
    "0" * 50 + "1",
    "9" * 50,
    "12,5",
]
TIMES = [
    None,
    "",
    "17:15",
    "17:16",
    "18:0",
    "9:05",
    "23:59",
    "24:00",
    "18:60",
    " 18:00",
    "18:00\n",
    "018:00",
    "19:30",
]
AMOUNTS = [
    None,
    0,
    -1,
    -4321,
    10,
    999,
    1000,
    14_999,
    15_010,
    25_000,
    25_001,
    99_999,
    100_000,
    2_000_000,
    2_000_001,
]
SALARIES = [
    None,
    -10,
    509_999,
    *[510_000, 599_999, 600_000, 750_010, 900_000, 900_001, 99_999_999] * 3,
]
PURCHASE_AMOUNTS = [
    None,
    -400_000,
    0,
    1000,
    199_999,
    200_000,
    200_010,
    300_000,
    300_001,
    300_050,
    500_000,
    500_001,
]
BIGINT_BOUNDS = [2**63 - 1, -(2**63)]
BRANCHES = [None, "", "T01", "T01", "T02", "T02", "t01", "T1", "T1 ", "T001"]
PLATES = [None, "", "- -", "ab-12", "AB 12", "ñb12", "ÑB12", "😀" * 8, "x" * 9]
STATES = [
    None,
    "",
    "reserva",
    "Reserva ",
    "x" * 16,
    *["Reserva", "Ingresado", "Entregado", "Anulado"] * 3,
]
PAYMENT_METHODS = [
    None,
    "",
    "efectivo",
    " Tarjeta ",
    "\tTARJETA",
    "efectıvo",
    *["EFECTIVO", "TARJETA", "TRANSFERENCIA"] * 3,
]

CATALOG = [
    *(
        ("ocupacion", code, None, name, None)
        for code, name in [(1, ""), (3, "a"), (13, "óptico"), (18, None)]
    ),
    *(
        ("tipo_cliente", code, None, name, None)
        for code, name in [(10, "Pensión"), (20, "")]
    ),
    *(("comuna", code, None, "Sur", None) for code in (82, 84)),
    *(
        ("salud", code, None, name, system)
        for code, name, system in [
            (10, "plan UNO-a", 1),
            (40, "", 2),
            (45, "medio", 3),
            (50, None, 4),
            (100, "cien", None),
            (110, "x", 5),
        ]
    ),
    *(
        ("sistema_salud", code, text_code, name, None)
        for code, text_code, name in [
            (1, "F", "Fondo común"),
            (2, "I", "Privado"),
            (3, "X", ""),
            (4, "", "sin sistema"),
            (5, "M", "FONDO COMÚN"),
        ]
    ),
    *(
        ("cargo", code, None, name, None)
        for code, name in [
            (100, "Jefe de Atención"),
            (200, "ATENCIÓN"),
            (300, "atencion"),
            (400, "atencio\u0301n"),
        ]
    ),
    *(
        ("unidad", code, None, name, None)
        for code, name in [(1, "u.de niños"), (2, ""), (3, "larga " * 8)]
    ),
    *(
        ("especialidad", code, None, name, None)
        for code, name in enumerate(["Ojo", "Ojo", "OJO", "", None], 1)
    ),
    ("banco", 1, None, "Banco", None),
    *(
        ("taller", code, text_code, None, None)
        for code, text_code in enumerate(["T01", "T02", "T02", None, "T1"], 1)
    ),
    *(("servicio", code, None, None, None) for code in (400, 402, 404)),
    *(
        ("sucursal", code, None, name, None)
        for code, name in enumerate(["av.sur 1", "ALTO", "Ágora", " A", None], 1)
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple | dict]]:
    """Generate rows for every extract read by the registered jobs, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def pick_fk(keys: list) -> object:
        """Return a random foreign key, skewed towards the first key and sometimes null or unmatched."""
        return pick(
            [
                keys[0],
                keys[0],
                pick(keys),
                pick(keys),
                pick(keys),
                pick(keys),
                pick([None, 777]),
            ]
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
        return rng.sample(rows, len(rows))

    person_ids = [
        7_654_321,
        -5,
        0,
        99_999_999,
        100_000_000,
        *BIGINT_BOUNDS,
        *range(1000, 1150),
    ]
    employee_ids = [6_000_001, -7, 123_456_789, *range(2000, 2080)]
    card_ids = list(range(1, 90))
    purchase_ids = list(range(1, 300))
    voucher_ids = list(range(1, 400))
    order_ids = list(range(1, 25))
    line_numbers = rng.sample(range(-50, 5000), 400)
    roles = [f"rol_{n}" for n in range(12)]
    users = [f"usuario_ñ{n}" for n in range(15)]

    def pick_supervisor(index: int) -> int | None:
        return pick(
            [employee_ids[index - 1]] * 8
            + [
                pick(employee_ids),
                pick(employee_ids),
                pick([employee_ids[index], None, None, 777]),
            ]
        )

    def randomize_case(name: str | None) -> str | None:
        return name and pick([name, name.upper()])

    return {
        "catalogo": CATALOG,
        "persona": [
            (
                person_id,
                pick(CHECK_DIGITS),
                pick(NAMES),
                pick(NAMES),
                pick(NAMES),
                pick(NAMES),
                pick(DATES + EXTREME_DATES),
                pick([*DATES, date(2019, 12, 31), date(2020, 1, 1)]),
                pick(ADDRESSES),
                pick([None, 82, 82, 84, 84, 999]),
                pick([None, rng.randrange(-5, 90)]),
                pick([pick(EMAILS), f"{rng.randrange(90)}@c.example", None]),
                pick([None, 1, 3, 13, 13, 18, 999]),
                pick([None, 10, 10, 20, 999]),
                pick([None, 10, 10, 40, 45, 50, 100, 110, 999]),
                pick([None, "", "a", "A", "A", "A"]),
                pick([*AMOUNTS, 1000, 1000, *BIGINT_BOUNDS]),
                pick([*AMOUNTS, 499, 500, 800, 801, *BIGINT_BOUNDS]),
            )
            for person_id in person_ids
        ],
        "empleado": [
            (
                rut,
                pick(CHECK_DIGITS),
                pick([None, None, None, pick([460, 467, 481, 5, 5, 900])]),
                pick(NAMES + ["eva"] * 30),
                pick(NAMES),
                pick(NAMES + ["paz"] * 30),
                pick(NAMES),
                pick(SALARIES),
                pick([None, None, 0, 5]),
                pick([None, -3, 0, 39_999, 40_000, -(2**63)]),
                pick_supervisor(index),
                pick([None, 100, 200, 200, 300, 400, 999]),
                pick([None, 1, 2, 3, 99]),
            )
            for index, rut in enumerate(employee_ids)
        ],
        "tarjeta": [
            (card_id, pick_fk(person_ids), pick(DATES), pick([*AMOUNTS, 250_000_000]))
            for card_id in card_ids
        ],
        "transaccion": with_duplicates(
            [
                (
                    purchase_id,
                    pick_fk(card_ids),
                    pick(TIMESTAMPS),
                    pick(PURCHASE_AMOUNTS),
                    pick([None, 0, 1, 1, 2]),
                    pick_fk([1, 2, 3, 4, 5]),
                    pick(LOAD_DATES),
                )
                for purchase_id in purchase_ids
            ]
        ),
        "cuota": with_duplicates(
            [
                (
                    pick_fk(card_ids) or 777,
                    pick_fk(purchase_ids),
                    pick([None, -1, 0, 1, 1, 1, 2, 13, 63, 64, 65, 999, 1000]),
                    pick(DATES + EXTREME_DATES[:2]),
                    pick([*AMOUNTS, 1000, 1000, 10_000_000]),
                )
                for _ in range(600)
            ]
        ),
        "bono_consulta": with_duplicates(
            [
                (
                    voucher_id,
                    pick_fk(person_ids),
                    pick_fk(employee_ids),
                    pick_fk([1, 2, 3, 4, 5]),
                    pick(DATES),
                    pick(TIMES),
                    pick(AMOUNTS),
                    pick(LOAD_DATES),
                )
                for voucher_id in voucher_ids
            ]
        ),
        "pago": [
            (
                line_number,
                pick_fk(list(range(120))),
                pick_fk(voucher_ids),
                pick(DATES),
                pick(
                    [
                        None,
                        *map(
                            Decimal,
                            [
                                "0",
                                "-1",
                                "0.01",
                                "10",
                                "499.50",
                                "1000",
                                "1000",
                                "99999999.99",
                            ],
                        ),
                    ]
                ),
                pick(PAYMENT_METHODS),
                pick([None, 1, 1, 1, 777]),
                pick(LOAD_DATES),
            )
            for line_number in line_numbers
        ],
        "mantencion": [
            (
                line_number,
                pick_fk(order_ids),
                pick(BRANCHES),
                pick(RAW_DATE_STRINGS + RAW_DATE_STRINGS[2:7] * 3),
                pick(RAW_DATE_STRINGS + RAW_DATE_STRINGS[:7] * 3),
                pick(PLATES),
                pick_fk(employee_ids),
                pick(RAW_COST_STRINGS),
                pick(STATES),
            )
            for line_number in line_numbers[:250]
        ],
        "detalle_servicio": [
            (
                line_number,
                pick_fk([*order_ids, 30, 31]),
                pick_fk([400, 402, 404]),
                pick([None, 1000]),
                pick([None, -1, 1000]),
                pick(BRANCHES),
            )
            for line_number in line_numbers
        ],
        "propiedad": [
            (
                property_id,
                pick(ADDRESSES),
                pick([None, "", "A", "a", "A ", "B", "E", "Z" * 16]),
                pick([None, 82, 84, 87, 90]),
                pick([None, 0, 1, 3]),
                pick([None, -5, 0, 399_999, 400_000, 599_999, 600_000, 1_500_001]),
                pick([None, -15, 5, 15, 999_999, 99_999_999]),
                pick_fk(person_ids),
                pick(TIMESTAMPS),
                pick([None, pick(TIMESTAMPS)]),
            )
            for property_id in range(200)
        ],
        "permiso": with_duplicates(
            [
                (
                    randomize_case(
                        pick(
                            [
                                "",
                                pick(roles),
                                pick(users),
                                pick(users),
                                pick(users),
                                pick(users),
                            ]
                        )
                    ),
                    randomize_case(pick([None, None, "", pick(roles)])),
                    randomize_case(
                        pick([None, "", "select", "select ", "create view"])
                    ),
                    randomize_case(pick([None, "", "d.t1", "d.t2"])),
                    pick([None, True, False]),
                )
                for _ in range(300)
            ]
        )
        + [("", users[0], None, None, None)],
        "tarifa": [(400, "Luces", 45_000), (402, None, None)],
        "catalogo_receta": [
            (
                line_number,
                pick(["region", "comuna", "diagnostico", "Comuna", None]),
                pick([None, 82, 84]),
                pick(NAMES),
                pick([None, 82, 84]),
            )
            for line_number in line_numbers[:40]
        ],
        "medicamento": [
            (
                medication_id,
                pick(NAMES),
                None,
                stock,
                1,
                pick([None, Decimal("-0.01"), Decimal("99999999.99")]),
            )
            for medication_id, stock in zip(
                (10, 9, -1, 3, 4, 5), (60, None, -5, 0, 30, 9999)
            )
        ],
        "receta": [
            (
                prescription_id,
                pick(DATES + EXTREME_DATES),
                pick(DATES),
                pick(ADDRESSES),
                pick_fk(person_ids[:9]),
                pick_fk(employee_ids),
                None,
                pick_fk([82, 84]),
                1,
            )
            for prescription_id in range(150)
        ],
        "carga_receta": [
            {
                "nro_linea": line_number,
                "tipo": pick(["dosis", "dosis", "dosis", "pago_receta", "Dosis"]),
                "id_receta": pick_fk(list(range(150))),
                "id_medicamento": pick_fk([10, 9, -1, 3, 4]),
                "unidades_medicamento": pick([None, -2, 0, 10, 10, 20, 30]),
                "id_pago": pick_fk(list(range(60))),
                "dias_tratamiento": pick([None, -1, 0, 1, 1, 28, 30, 365, 10**12]),
                "monto": pick([None, Decimal("-1"), Decimal("99999999.99")]),
            }
            for line_number in line_numbers
        ],
    }
