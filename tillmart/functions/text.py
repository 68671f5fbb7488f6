"""Normalisation of free text and codes. Trimming removes spaces only, never tabs or line breaks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    lower,
    replace,
    substr,
    trim,
    upper,
    when,
)

from tillmart.functions.columns import as_column, reusable


@reusable
def tidy(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


@reusable
def is_padded(text: Column | str) -> Column:
    """Check whether the text has leading or trailing spaces."""
    return trim(text) != as_column(text)


@reusable
def clean_code(text: Column | str) -> Column:
    """Trim and uppercase an item code or transaction type, returning null if it is blank."""
    return upper(tidy(text))


@reusable
def clean_branch_code(text: Column | str) -> Column:
    """Trim a branch code, remove its dashes and uppercase it, returning null if the result is blank."""
    stripped = replace(trim(text), lit("-"))
    return when(trim(stripped) != "", upper(stripped))


def sentence_case(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest. ``initcap`` would capitalise every word."""
    return concat(upper(left(text, lit(1))), lower(substr(text, lit(2))))
