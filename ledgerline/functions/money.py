"""Money rounding rules.

Two rules are in use and both are kept:

* order cost of goods is summed as decimals and rounded to whole units with
  halves away from zero (``round`` on a decimal, HALF_UP);
* an ad cost is read exactly from its JSON text and rounded with halves toward
  +infinity (2.5 gives 3, -2.5 gives -2), i.e. ``floor(x + 0.5)`` computed on
  an exact decimal, never on a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal amount as text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def round_half_away(amount: Column) -> Column:
    """Round a decimal to a whole bigint, halves away from zero; null stays null."""
    return F.round(amount, 0).cast("bigint")


def ad_cost(amount_text: Column) -> Column:
    """Whole-unit ad cost from the amount's JSON text.

    JSON null (a null text) gives 0; text holding a decimal number is read
    exactly and rounded half toward +infinity; any other text gives null.
    """
    exact = amount_text.try_cast("decimal(38,18)")
    rounded = F.floor(exact + F.lit(0.5).cast("decimal(38,18)")).cast("bigint")
    return (F.when(amount_text.isNull(), F.lit(0).cast("bigint"))
            .when(amount_text.rlike(DECIMAL_TEXT), rounded)
            .otherwise(F.lit(None).cast("bigint")))
