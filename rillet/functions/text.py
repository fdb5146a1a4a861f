"""String expressions: line trimming, field splitting, quoting and name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what a Java-style String.trim removes.
# Plain SQL trim only removes spaces and would leave tabs at the ends of a line.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# One CSV cell and its closing comma, matched from where the previous cell ended (\G): a
# field wholly in double quotes (commas allowed inside) or any run of non-commas. The line
# gets one extra comma so every cell ends with one. Linear: no backtracking across cells.
_CSV_CELL = r'\G("[^"]*"(?=,)|[^,]*),'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_line(c: Column | str) -> Column:
    """Strip every character up to U+0020 (tabs and control characters included) from both ends."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def trim_blanks(c: Column | str) -> Column:
    """Strip white space (Unicode-aware) from both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def split_fields(c: Column | str, sep: str = "\t") -> Column:
    """Split on a literal separator with no quote handling; empty trailing fields are kept."""
    return F.split(_col(c), _escape(sep), -1)


def split_csv_cells(c: Column | str) -> Column:
    """Split a CSV line on commas, keeping commas inside a field that is wholly enclosed in
    double quotes; a trailing comma yields a final empty cell."""
    return F.regexp_extract_all(F.concat(_col(c), F.lit(",")), F.lit(_CSV_CELL), 1)


def unquote_cells(cells: Column | str) -> Column:
    """Unquote every cell of an array and turn empty cells into NULL."""
    return F.transform(_col(cells), lambda x: F.nullif(unquote(x), F.lit("")))


def field(fields: Column | str, position: int) -> Column:
    """The 1-based ``position``-th element, NULL when the array is shorter."""
    return F.get(_col(fields), position - 1)


def unquote(c: Column | str) -> Column:
    """Remove the double quotes around a field that is wholly enclosed in them."""
    return F.regexp_replace(_col(c), r'^"(.*)"$', "$1")


def nfc(c: Column | str) -> Column:
    """Unicode NFC composition, evaluated in the JVM by the ICU normaliser that ships with Spark."""
    c = _col(c)
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"),
                         F.coalesce(c, F.lit("")), F.lit(False))
    return F.when(c.isNotNull(), composed)


def name_key(c: Column | str, compose: bool = False) -> Column:
    """Matching key for a name: optionally NFC-composed, trimmed of white space, lower-cased."""
    c = _col(c)
    if compose:
        c = nfc(c)
    return F.lower(trim_blanks(c))


def _escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".[]{}()\*+-?^$|" else ch for ch in sep)
