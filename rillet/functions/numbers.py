"""Number parsing and rounding.

Two parsing rules exist because the two sales jobs disagree on dirty input:

* strict - what Java's ``Double.parseDouble`` accepts: optional blanks and sign, decimal
  digits with optional point and exponent, an optional ``d``/``D``/``f``/``F`` suffix,
  hexadecimal floats, and the exact words ``NaN`` and ``Infinity``;
* lenient - what a CSV reader's double conversion accepts: the same decimal forms and
  suffix, no hexadecimal floats, and ``nan``/``inf``/``infinity`` in any case.

A regular-expression guard decides acceptance and ``try_cast`` converts, so bad input gives
NULL instead of an ANSI-mode error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.text import _col, trim_line

# Possessive quantifiers (``*+``, ``++``): each run of digits or blanks is consumed once and
# never split between two quantifiers, so matching stays linear even on fields that are
# kilobytes of digits followed by junk. The accepted language is unchanged because the
# token after every possessive run can never be part of that run.
_BLANK = r"[\x00-\x20]*+"
_DECIMAL = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_HEX = r"0[xX](?:[0-9a-fA-F]++(?:\.[0-9a-fA-F]*+)?|\.[0-9a-fA-F]++)[pP][+-]?[0-9]++"

STRICT_NUMBER = rf"^{_BLANK}[+-]?(?:NaN|Infinity|(?:{_DECIMAL}|{_HEX})[fFdD]?){_BLANK}$"
LENIENT_NUMBER = rf"^{_BLANK}[+-]?(?:{_DECIMAL}[fFdD]?|(?i:nan|inf|infinity)){_BLANK}$"
DECIMAL_NUMBER = rf"^{_BLANK}[+-]?{_DECIMAL}{_BLANK}$"
INTEGER_TEXT = rf"^{_BLANK}[+-]?[0-9]++{_BLANK}$"


def is_strict_number(c: Column | str) -> Column:
    """True when the text is a number under the strict rule (NULL input gives false)."""
    return F.coalesce(_col(c).rlike(STRICT_NUMBER), F.lit(False))


def is_lenient_number(c: Column | str) -> Column:
    """True when the text is a number under the lenient rule (NULL input gives false)."""
    return F.coalesce(_col(c).rlike(LENIENT_NUMBER), F.lit(False))


def is_decimal_number(c: Column | str) -> Column:
    """True for plain decimal or scientific notation with optional sign."""
    return F.coalesce(_col(c).rlike(DECIMAL_NUMBER), F.lit(False))


def is_integer_text(c: Column | str) -> Column:
    """True for a whole number with optional sign and blanks (NULL input gives false)."""
    return F.coalesce(_col(c).rlike(INTEGER_TEXT), F.lit(False))


def number_value(c: Column | str) -> Column:
    """The double value of text already known to be a number under either rule; the sign of
    NaN is ignored."""
    text = trim_line(_col(c))
    return (F.when(F.lower(text).isin("nan", "+nan", "-nan"), F.lit(float("nan")))
            .otherwise(text.try_cast("double")))



def parse_double_strict(c: Column | str) -> Column:
    """Parse with ``Double.parseDouble`` rules; NULL where that would throw."""
    c = _col(c)
    return F.when(is_strict_number(c), number_value(c))


def parse_double_lenient(c: Column | str) -> Column:
    """Parse with the lenient CSV rule; NULL where it does not apply."""
    c = _col(c)
    return F.when(is_lenient_number(c), number_value(c))


def parse_decimal(c: Column | str) -> Column:
    """Parse a plain decimal number; anything else (``n/a``, ``-``, ``1,5``) gives NULL."""
    c = _col(c)
    return F.when(is_decimal_number(c), trim_line(c).try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Parse a whole number into an int; anything else gives NULL."""
    c = _col(c)
    return F.when(is_integer_text(c), trim_line(c).try_cast("int"))


def round_half_up(c: Column | str, places: int) -> Column:
    """Decimal rounding, halves away from zero, of the value's shortest decimal text."""
    return F.round(_col(c), places)


def round_cents(c: Column | str) -> Column:
    """``Math.round(x * 100) / 100``: halves go towards +infinity, NaN gives 0.0,
    infinities saturate at the long range - exactly the behaviour of a Java reducer."""
    return F.floor(_col(c) * 100 + 0.5) / 100
