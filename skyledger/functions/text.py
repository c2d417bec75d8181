"""Column expressions for sorting, matching and labelling place names."""

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def alphabetical_sort_keys(column: str) -> list[Column]:
    """Return sort keys for display order: Unicode root collation, with ties broken by code point."""
    return [F.collate(F.col(column), "UNICODE"), F.col(column)]


def matches_any(text: Column, names: Iterable[str]) -> Column:
    """Check whether ``text`` is one of ``names``. Case-insensitive, but sensitive to accents and whitespace."""
    return F.lower(text).isin([F.lower(F.lit(name)) for name in names])


def place_label() -> Column:
    return F.concat_ws(", ", "city", "country")


def normalize_text(text: Column) -> Column:
    """Strip accents, lowercase and trim the text, so that spelling variants of a name compare equal."""

    @F.pandas_udf("string")
    def normalize_nfd(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: unicodedata.normalize("NFD", value), na_action="ignore"
        )

    return F.trim(F.lower(F.regexp_replace(normalize_nfd(text), r"\p{Mn}", "")))
