"""Parse string values into typed job arguments."""

import inspect
import re
from collections.abc import Callable, Mapping
from datetime import date
from decimal import Decimal
from typing import get_args

# Parameter type -> (format description, regex, parser), ordered widest type first.
_PARSERS = {
    Decimal: ("a number", r"-?[0-9]{1,18}(\.[0-9]{1,12})?", Decimal),
    int: ("a whole number", r"-?[0-9]{1,18}", int),
    date: ("a date like 2025-09-15", r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date.fromisoformat),
    str: ("some text", r"(?s).+", str),
}


class ParameterError(ValueError):
    """Raised when a parameter is missing, unknown or malformed."""


def parse_parameters(
    job: Callable, raw_values: Mapping[str, str], fixed_args: Mapping[str, object]
) -> dict[str, object]:
    """Return a job's arguments: `fixed_args` plus `raw_values` parsed according to its type annotations."""
    parameters = {
        name: param
        for name, param in inspect.signature(job).parameters.items()
        if name not in fixed_args
    }
    if unknown := sorted(raw_values.keys() - parameters.keys()):
        raise ParameterError(f"unknown parameter {', '.join(unknown)}")
    if missing := [
        name
        for name, param in parameters.items()
        if param.default is param.empty and name not in raw_values
    ]:
        raise ParameterError(f"missing parameter {', '.join(missing)}")
    return {
        **fixed_args,
        **{
            name: _parse(name, text, parameters[name].annotation)
            for name, text in raw_values.items()
        },
    }


def _parse(name: str, text: str | None, annotation: type) -> object:
    accepted_types = get_args(annotation) or (annotation,)
    target_type = next(
        (candidate for candidate in _PARSERS if candidate in accepted_types), None
    )
    if target_type is None or not isinstance(annotation, (type, type(int | None))):
        raise ParameterError(f"parameter {name} can't be given as text")
    expected, pattern, parser = _PARSERS[target_type]
    if text is None or not re.fullmatch(pattern, text):
        raise ParameterError(f"parameter {name} must be {expected}, not {text!r}")
    try:
        return parser(text)
    except ValueError as error:
        raise ParameterError(
            f"parameter {name} must be {expected}, not {text!r}"
        ) from error
