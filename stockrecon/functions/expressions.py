"""Column expressions for the two ERPs' conventions.

All helpers return built-in Spark column expressions, so they stay inside whole-stage codegen.
The target ERP stores fixed-width text padded with blanks, dates as ``yyyyMMdd`` text, and
flags where NULL differs from blank; its key comparisons ignore case and trailing blanks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockrecon import config

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rtrim(c: ColumnOrName) -> Column:
    """Remove trailing blanks, as fixed-width text comparison does."""
    return F.rtrim(col(c))


def is_blank(c: ColumnOrName) -> Column:
    """Not null and empty once trailing blanks are removed."""
    c = col(c)
    return c.isNotNull() & (F.rtrim(c) == F.lit(""))


def is_filled(c: ColumnOrName) -> Column:
    """Not null and not empty once trailing blanks are removed."""
    c = col(c)
    return c.isNotNull() & (F.rtrim(c) != F.lit(""))


def text_eq(c: ColumnOrName, value: str) -> Column:
    """Equality that ignores the column's trailing blanks; case and accents matter.

    The implied prefix test comes first: on a stored column it reaches the Parquet scan,
    where row-group statistics can skip data before the exact test runs.
    """
    c = col(c)
    return c.startswith(value) & (F.rtrim(c) == F.lit(value))


def ci_key(c: ColumnOrName) -> Column:
    """Key for case-insensitive, accent-sensitive, trailing-blank-insensitive equality."""
    return F.upper(F.rtrim(col(c)))


def concat_text(*parts: ColumnOrName) -> Column:
    """Concatenate, with a NULL part counting as empty text."""
    return F.concat(*[F.coalesce(col(p).cast("string"), F.lit("")) for p in parts])


def ymd_date(c: ColumnOrName) -> Column:
    """Read ``yyyyMMdd`` text as a date; NULL when empty, malformed or NULL."""
    t = F.rtrim(col(c))
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def ymd_date_or_blank(c: ColumnOrName) -> Column:
    """Read ``yyyyMMdd`` text as the target ERP does: empty or malformed text is 1900-01-01."""
    c = col(c)
    return F.when(c.isNotNull(), F.coalesce(ymd_date(c), F.lit(config.BLANK_DATE).cast("date")))


def item_number(c: ColumnOrName) -> Column:
    """Integer written in item text: surrounding blanks ignored, empty is 0, non-integer NULL."""
    t = F.trim(col(c))
    return F.when(t == F.lit(""), F.lit(0)).when(
        t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int")
    )


def round3(c: ColumnOrName) -> Column:
    """Round a quantity half away from zero to three decimals."""
    return col(c).cast("decimal(38,3)")


def round4(c: ColumnOrName) -> Column:
    """Round a total half away from zero to four decimals, as a money value."""
    return col(c).cast("decimal(38,4)")


def latin1_text(c: ColumnOrName) -> Column:
    """Read a binary column as Latin-1 text; NULL stays NULL."""
    return F.decode(col(c), config.QUEUE_TEXT_ENCODING)


def json_text_field(text: ColumnOrName, field: str) -> Column:
    """Value of the first ``"field":"value"`` in JSON text, or NULL when there is none."""
    pattern = '"' + field + '":"([^"]*)"'
    t = col(text)
    return F.when(t.rlike(pattern), F.regexp_extract(t, pattern, 1))
