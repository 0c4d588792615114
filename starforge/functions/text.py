"""Column expressions for text cleaning."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text that stands for a missing value, matched exactly (the default
# missing-value markers of the pandas CSV reader, empty field included).
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Characters deleted from text before it is published to the warehouse.
QUOTE_CHARS = "'\""


def is_null_token(col: Column | str, tokens=NULL_TOKENS) -> Column:
    """True where the text equals one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(list(tokens))


def null_if_token(col: Column | str, tokens=NULL_TOKENS) -> Column:
    """NULL where the text is a missing-value token, else the text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_null_token(c, tokens), F.lit(None).cast("string")).otherwise(c)


def missing_or(col: Column | str, default: str, tokens=NULL_TOKENS) -> Column:
    """The default where the text is NULL or a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | is_null_token(c, tokens), F.lit(default)).otherwise(c)


def strip_quotes(col: Column | str) -> Column:
    """Delete every single and double quote; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, QUOTE_CHARS, "")
