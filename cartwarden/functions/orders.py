"""Column expressions derived from a single order."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwarden.functions.expressions import ColumnOrName, as_column
from cartwarden.sources.schemas import MONEY

# City tier labels, and the pincode prefixes of the Tier 1 (metro) cities.
METRO_TIER = "Tier 1"
OTHER_TIER = "Tier 2/3"
METRO_PREFIXES = ("400", "110", "560", "600")


def net_amount(gross: ColumnOrName, discount: ColumnOrName) -> Column:
    """Return gross minus discount. The result may be negative, and is null if it overflows the money type."""
    return (as_column(gross) - as_column(discount)).try_cast(MONEY)


def city_tier(
    pincode: ColumnOrName, metro_prefixes: Sequence[str] = METRO_PREFIXES
) -> Column:
    """Return the city tier of a pincode, treating null as non-metro."""
    is_metro = as_column(pincode).rlike(
        rf"\A(?:{'|'.join(map(re.escape, metro_prefixes))})"
    )
    return F.when(is_metro, METRO_TIER).otherwise(OTHER_TIER)


def discount_fraction(discount: ColumnOrName, gross: ColumnOrName) -> Column:
    """Return discount divided by gross: 0 if either is null or both are 0, and infinite if only gross is 0."""
    discount = as_column(discount).cast("double")
    gross = as_column(gross).cast("double")
    zero_gross_fallback = F.when(
        (gross == 0) & (discount != 0), discount * float("inf")
    )
    return F.coalesce(F.try_divide(discount, gross), zero_gross_fallback, F.lit(0.0))
