"""Validation of month folder names: exactly six ASCII digits, compared lexicographically."""

import re

from pyspark.sql import Column

from wardline.functions.columns import to_column

_MONTH_PATTERN = "[0-9]{6}"


def is_month(folder: Column | str) -> Column:
    """Check whether a column matches the six-digit month format, ignoring calendar validity."""
    return to_column(folder).rlike(rf"^{_MONTH_PATTERN}\z")


def is_month_name(name: str) -> bool:
    """Check whether a Python string matches the six-digit month format."""
    return re.fullmatch(_MONTH_PATTERN, name) is not None


def validate_month(name: str) -> str:
    """Return ``name``, or raise ``ValueError`` if it does not match the month format."""
    if not is_month_name(name):
        raise ValueError(
            f"A month is named by six digits, such as 202509, not {name!r}"
        )
    return name
