"""Data quality checks for payments that violate the shop's terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstrata.schema import PAYMENTS
from shopstrata.sources.archive import Archive

# Only credit card payments can have multiple installments, up to this limit.
MAX_CARD_INSTALLMENTS = 12


def find_bad_installments(payments: DataFrame) -> DataFrame:
    """Return payments with fewer than one installment, or more than their payment type allows."""
    allowed_expr = f"if(payment_type = 'credit_card', {MAX_CARD_INSTALLMENTS}, 1) AS allowed_installments"
    payments_with_limit = payments.selectExpr(*PAYMENTS.field_names, allowed_expr)
    return payments_with_limit.filter(
        "payment_installments NOT BETWEEN 1 AND allowed_installments"
    )


def installment_terms_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments whose installment count is invalid for their payment type."""
    return find_bad_installments(Archive(spark, folder).current(PAYMENTS))
