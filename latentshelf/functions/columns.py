"""General-purpose column expressions."""

import json
import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def with_pushdown_barrier(*columns: Column) -> Column:
    """Wrap expensive named columns in a generator so downstream filters reuse their values.

    Spark pushes a filter below a projection by copying the projected expressions into it, which
    would parse a line once per condition. It does not push a filter through a generator.
    """
    return inline(array(struct(*columns)))


def literal_array(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def sum_or_zero(column: Column | str, where: Column | None = None) -> Column:
    """Sum a column over the rows matching `where`, returning 0 if there are none."""
    return coalesce(
        F.sum(column if where is None else when(where, as_column(column))), lit(0)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Strip markup tags and tokenize text in any script into lowercase words."""
    plain_text = regexp_replace(lower(text), r"</?[a-z][^<>]*>", " ")
    return regexp_extract_all(plain_text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
