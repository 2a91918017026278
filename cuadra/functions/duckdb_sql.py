"""DuckDB SQL equivalents of the column expressions, used to build reference queries for tests."""

MONTHS = """['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio',
    'julio', 'agosto', 'septiembre', 'octubre', 'noviembre', 'diciembre']"""

_LOWER_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def title_case(text: str) -> str:
    """Capitalize each sequence of letters or digits."""
    tokens = rf"regexp_extract_all({text}, '[\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def ascii_upper(text: str) -> str:
    """Convert ASCII letters to uppercase."""
    return f"translate({text}, '{_LOWER_LETTERS}', '{_LOWER_LETTERS.upper()}')"


def ascii_lower(text: str) -> str:
    """Convert ASCII letters to lowercase."""
    return f"translate({text}, '{_LOWER_LETTERS.upper()}', '{_LOWER_LETTERS}')"


def format_masked_number(
    value: str, digits: int, width: int, prefix: str = "", separator: str = "."
) -> str:
    """Format a rounded number to a fixed width with thousands separators, filling with `#` on overflow."""
    rounded = f"round(({value})::DECIMAL(38, 12))::HUGEINT"
    unsigned_text = (
        f"replace(format('{{:,}}', abs({rounded})::BIGINT), ',', '{separator}')"
    )
    return f"""CASE WHEN abs({rounded}) >= {10**digits} THEN repeat('#', {width})
        ELSE lpad(if({rounded} < 0, '-', '') || '{prefix}' || {unsigned_text}, {width}, ' ') END"""


def format_zero_padded_id(value: str) -> str:
    """Format an ID as a sign position followed by eight zero-padded digits with dot separators."""
    digits = f"lpad(abs({value}::HUGEINT)::VARCHAR, 8, '0')"
    return rf"""CASE WHEN abs({value}::HUGEINT) > 99999999 THEN repeat('#', 11)
        ELSE if({value} < 0, '-', ' ') || regexp_replace({digits}, '(..)(...)(...)', '\1.\2.\3') END"""


def rounded_mean(value: str) -> str:
    """Compute the mean of integers, rounded once, half away from zero."""
    return f"(sign(sum({value})) * ((2 * abs(sum({value})) + count({value})) // (2 * count({value}))))::BIGINT"


def format_long_date(value: str) -> str:
    """`03 DE MAYO       2021`."""
    return f"strftime({value}, '%d DE ') || rpad(upper({MONTHS}[month({value})]), 10, ' ') || strftime({value}, ' %Y')"


def format_short_date(value: str) -> str:
    """Format a date as `03.may.2021`."""
    return f"strftime({value}, '%d.') || left({MONTHS}[month({value})], 3) || strftime({value}, '.%Y')"


def parse_date(text: str) -> str:
    """Parse a `d-M-yyyy` string as a date, returning null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND {text} NOT LIKE '%0000'
        THEN try_strptime({text}, '%d-%m-%Y')::DATE END"""


def minute_of_day(text: str) -> str:
    """Parse a time string into minutes since midnight, returning null if it is invalid."""
    hour, minute = (
        f"TRY_CAST(split_part({text}, ':', {part}) AS INTEGER)" for part in (1, 2)
    )
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}:[0-9]{{1,2}}') AND {hour} < 24 AND {minute} < 60
        THEN {hour} * 60 + {minute} END"""


def age_rounded_up(birth_date: str) -> str:
    """Compute age in years as of 2025-09-15, rounded up."""
    return f"(2025 - year({birth_date}) + (strftime({birth_date}, '%m%d') < '0915')::INTEGER)::INTEGER"


def completed_years(start: str, end: str) -> str:
    """Count the full years from `start` to `end`."""
    years = f"(year({end}) - year({start}))::INTEGER"
    return f"({years} - (({start}::DATE + to_years({years}))::DATE > {end}::DATE)::INTEGER)"


def shift_months(value: str, months: str) -> str:
    """Shift a date by whole months. A month end always maps to a month end."""
    shifted = f"({value} + to_months(({months})::INTEGER))::DATE"
    return f"if({value} = last_day({value}), last_day({shifted}), {shifted})"
