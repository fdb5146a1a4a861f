"""Column expressions shared by every job; all run inside Spark's JVM code generation."""

from rillet.functions.dates import parse_iso_date
from rillet.functions.numbers import (
    is_decimal_number,
    is_integer_text,
    is_lenient_number,
    is_strict_number,
    number_value,
    parse_decimal,
    parse_double_lenient,
    parse_double_strict,
    parse_integer,
    round_cents,
    round_half_up,
)
from rillet.functions.text import (
    field,
    name_key,
    nfc,
    split_csv_cells,
    split_fields,
    trim_blanks,
    trim_line,
    unquote,
    unquote_cells,
)

__all__ = [
    "field", "is_decimal_number", "is_integer_text", "is_lenient_number",
    "is_strict_number", "name_key", "nfc", "number_value", "parse_decimal", "parse_double_lenient",
    "parse_double_strict", "parse_integer", "parse_iso_date", "round_cents", "round_half_up",
    "split_csv_cells", "split_fields", "trim_blanks", "trim_line", "unquote", "unquote_cells",
]
