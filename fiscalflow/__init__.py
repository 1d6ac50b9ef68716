"""fiscalflow: Spark jobs for Brazilian invoice analytics, the meal-voucher
roster and an invoice-document registry."""

__version__ = "0.1.0"
