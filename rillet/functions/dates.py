"""Date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.text import _col


def parse_iso_date(c: Column | str, trim: bool = True) -> Column:
    """A ``yyyy-MM-dd`` calendar date; impossible dates and other layouts such as
    ``dd/MM/yyyy`` give NULL. With ``trim``, blanks around the text are allowed."""
    text = F.btrim(_col(c)) if trim else _col(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))
