"""Column expressions: text folding, exact number and date reading, fiscal
rules and document parsing.  All but reply parsing stay inside the JVM."""

from fiscalflow.functions.fiscal import (
    amount_text,
    br_to_iso,
    format_brl,
    is_valid_cnpj,
    iso_to_br,
)
from fiscalflow.functions.text import fold, is_blank, normalize_label, normalize_labels, strip_accents
from fiscalflow.functions.values import (
    br_date,
    br_or_iso_date,
    decimal_text,
    export_timestamp,
    int_text,
    is_valid_br_date,
    iso_date,
)

__all__ = [
    "amount_text",
    "br_date",
    "br_or_iso_date",
    "br_to_iso",
    "decimal_text",
    "export_timestamp",
    "fold",
    "format_brl",
    "int_text",
    "is_blank",
    "is_valid_br_date",
    "is_valid_cnpj",
    "iso_date",
    "iso_to_br",
    "normalize_label",
    "normalize_labels",
    "strip_accents",
]
