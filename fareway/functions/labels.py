"""Display labels and text formatting of dashboard figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels shown for a pickup zone without a zone name or borough.
UNKNOWN_ZONE = "Zona desconocida"
UNKNOWN_BOROUGH = "N/A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zone_name_or_default(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(UNKNOWN_ZONE))


def borough_or_default(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(UNKNOWN_BOROUGH))


def zone_label(zone_name: Column | str, location_id: Column | str) -> Column:
    """Chart label 'name (id)', e.g. 'Alpha (10)'."""
    return F.concat(
        _col(zone_name), F.lit(" ("), _col(location_id).cast("string"), F.lit(")")
    )


def thousands_text(c: Column | str) -> Column:
    """Whole number with a comma between groups of three digits: '529,066'."""
    return F.format_number(_col(c), 0)


def decimal_text(c: Column | str, digits: int = 2) -> Column:
    """Number to a fixed count of decimals, without group separators.

    Rounds the exact binary value, halfway cases to the even digit (0.125 gives
    '0.12'), as Python's ``format(x, '.2f')`` does.
    """
    return F.regexp_replace(F.format_number(_col(c), digits), ",", "")
