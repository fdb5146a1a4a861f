"""Till export lines (``date TAB time TAB city TAB category TAB amount TAB payment``).

Two readings of the same lines:

* :func:`strict_records` - the strict reducer-style parser: trim the line, require six TAB
  fields and a number in field 5; everything else is dropped;
* :func:`permissive_records` - a headerless tab-separated reader with a declared schema:
  every non-blank line becomes a record, unreadable cells become NULL.

Each line is split once: the split goes through a one-element ``explode``, which the
optimiser does not inline into the rules that read it or into filters on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import (
    field,
    is_strict_number,
    number_value,
    parse_double_lenient,
    parse_iso_date,
    split_fields,
    trim_line,
    unquote_cells,
)

FIELDS = "_fields"


def with_strict_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_fields``: the line trimmed of control characters and blanks, split on TAB."""
    return lines.select("*", F.explode(F.array(split_fields(trim_line(line)))).alias(FIELDS))


def drop_reason_of(fields: Column | str = FIELDS) -> Column:
    """First strict rule broken, from the split fields: ``blank`` (the trimmed line is empty),
    ``too_few_fields`` (under six) or ``bad_amount`` (field 5 is not a number); NULL if kept."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return (F.when((F.size(fields) == 1) & (field(fields, 1) == ""), F.lit("blank"))
             .when(F.size(fields) < 6, F.lit("too_few_fields"))
             .when(~is_strict_number(field(fields, 5)), F.lit("bad_amount")))


def strict_drop_reason(line: Column | str = "line") -> Column:
    """The first strict rule a raw line breaks, or NULL when the line is kept."""
    return drop_reason_of(split_fields(trim_line(line)))


def strict_records(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept lines with ``category`` (field 4 as written), ``amount`` (field 5 parsed) and
    ``payment`` (field 6); ``keep`` columns are carried along."""
    fields = F.col(FIELDS)
    return (with_strict_fields(lines.select(*keep, line), line)
            .where((F.size(fields) >= 6) & is_strict_number(field(fields, 5)))
            .select(*keep,
                    field(fields, 4).alias("category"),
                    number_value(field(fields, 5)).alias("amount"),
                    field(fields, 6).alias("payment")))


def permissive_records(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed six-column records from every non-blank line.

    Cells come from the untrimmed line split on TAB; a cell wholly in double quotes loses
    them, an empty or missing cell is NULL and cells past the sixth are ignored. The date
    must be a valid ``yyyy-MM-dd`` day and the amount a lenient number, else NULL.
    """
    cells = F.col("_cells")
    return (lines.where(trim_line(line) != "")
            .select(*keep, F.explode(F.array(unquote_cells(split_fields(line)))).alias("_cells"))
            .select(*keep,
                    parse_iso_date(field(cells, 1)).alias("sale_date"),
                    field(cells, 2).alias("sale_time"),
                    field(cells, 3).alias("city"),
                    field(cells, 4).alias("category"),
                    parse_double_lenient(field(cells, 5)).alias("amount"),
                    field(cells, 6).alias("payment")))
