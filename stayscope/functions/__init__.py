"""Column-level helpers: all JVM-side expressions, no Python UDFs."""

from stayscope.functions.parsing import (
    created_date,
    decimal_or_null,
    is_blank,
    is_decimal_text,
    stay_date,
    strip_ws,
)
from stayscope.functions.text import normalize_text, text_tokens, token_count
from stayscope.functions.language import (
    language_code,
    origin_label,
    regional_origin_label,
    ORIGIN_LABELS,
    REGIONAL_ORIGIN_LABELS,
)

__all__ = [
    "created_date", "decimal_or_null", "is_blank", "is_decimal_text", "stay_date", "strip_ws",
    "normalize_text", "text_tokens", "token_count",
    "language_code", "origin_label", "regional_origin_label", "ORIGIN_LABELS",
    "REGIONAL_ORIGIN_LABELS",
    
]
