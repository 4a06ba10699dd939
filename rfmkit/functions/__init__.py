"""Column expressions used by the operators; all run inside Spark's codegen."""

from rfmkit.functions.dates import invoice_month, parse_invoice_date
from rfmkit.functions.money import line_amount, unit_price_decimal
from rfmkit.functions.text import normalize_description

__all__ = [
    "invoice_month",
    "line_amount",
    "normalize_description",
    "parse_invoice_date",
    "unit_price_decimal",
]
