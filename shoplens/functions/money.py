"""Exact money amounts from exported text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are summed as decimals so totals do not depend on partitioning or on the
# order rows arrive in.  An amount with more digits than the type holds stops the
# job: it would otherwise be missing from every total.
MONEY_TYPE = "decimal(38,12)"
MONEY_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def money(text: Column) -> Column:
    """Decimal value of ``-digits[.digits]`` text; anything else (``NA``, empty...) is null."""
    fits = text.try_cast(MONEY_TYPE)
    too_long = F.length(F.regexp_extract(text, r"\.([0-9]*?)0*\z", 1)) > 12
    refused = F.raise_error(F.concat(F.lit("amount does not fit "), F.lit(MONEY_TYPE), F.lit(": "), text))
    return F.when(text.rlike(MONEY_PATTERN),
                  F.when(fits.isNull() | too_long, refused.cast(MONEY_TYPE)).otherwise(fits))


def money_double(text: Column) -> Column:
    """The same amount as the double nearest to its text."""
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast("double"))
