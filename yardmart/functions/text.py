"""Expressions for parsing dates and formatting report values."""

from __future__ import annotations

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import expr, format_string, when

# Spark's cast also accepts `2025`, `2025-1-5` and timestamps, so validate the format first.
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null if the format or date is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_template(template: str) -> Column:
    """Render a ``str.format``-style template using each row's column values.

    A plain ``{name}`` placeholder renders null as ``None``. Format specs of the form ``02d``,
    ``.2f`` and ``.0%`` are supported.
    """
    pattern, values = "", []
    for literal_text, field_name, spec, _ in Formatter().parse(template):
        pattern += literal_text.replace("%", "%%")
        if field_name is not None:
            pattern += "%s"
            values.append(expr(_format_field_sql(f"`{field_name}`", spec)))
    return format_string(pattern, *values)


def _format_field_sql(value: str, spec: str) -> str:
    if not spec:
        return f"coalesce(string({value}), 'None')"
    if re.fullmatch(r"0[0-9]d", spec):
        return f"format_string('%{spec}', {value})"
    if not re.fullmatch(r"\.[0-9][f%]", spec):
        raise ValueError(f"Cannot print {value} with the format {spec!r}.")
    # format_string would round 0.625 up to 0.63. Given a pattern, format_number uses half-even
    # rounding and adds no thousands separators.
    number_pattern = ("0." + "0" * int(spec[1])).rstrip(".")
    if spec.endswith("%"):
        return f"concat(format_number({value} * 100, '{number_pattern}'), '%')"
    return f"format_number({value}, '{number_pattern}')"
