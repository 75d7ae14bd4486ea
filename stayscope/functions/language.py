"""Declared review language to traveller origin."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayscope.functions.parsing import strip_ws

# Origin of travellers by review language code, as the dashboard reports it.
ORIGIN_LABELS = {
    "vi": "Vietnam",
    "en": "English-speaking",
    "ru": "Russia",
    "ko": "Korea",
    "ja": "Japan",
    "zh": "China",
    "fr": "France",
    "de": "Germany",
    "es": "Spain",
    "it": "Italy",
}
# The same mapping with the regional codes it also names.
REGIONAL_ORIGIN_LABELS = {
    **ORIGIN_LABELS,
    "en-us": "English-speaking",
    "en-gb": "English-speaking",
    "zh-cn": "China",
    "zh-tw": "China",
}
OTHER_ORIGIN = "Other/Unknown"

_PLAIN_CODE = r"^[a-z]{1,4}\z"
_REGIONAL_CODE = r"^[a-z]{1,4}(-[a-z0-9]{1,8})?\z"


def language_code(c) -> Column:
    """Declared language stripped of outer white space and lower-cased."""
    return F.lower(strip_ws(F.col(c) if isinstance(c, str) else c))


def _label(code: Column, pattern: str, mapping: dict) -> Column:
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.when(code.rlike(pattern),
                  F.coalesce(F.try_element_at(lookup, code), F.lit(OTHER_ORIGIN)))


def origin_label(code) -> Column:
    """Origin for a 1-4 letter code; NULL when the code is not one (row is dropped)."""
    return _label(F.col(code) if isinstance(code, str) else code, _PLAIN_CODE, ORIGIN_LABELS)


def regional_origin_label(code) -> Column:
    """Origin that also admits ``xx-YYYY`` regional codes such as en-US or zh-CN."""
    return _label(F.col(code) if isinstance(code, str) else code, _REGIONAL_CODE,
                  REGIONAL_ORIGIN_LABELS)
