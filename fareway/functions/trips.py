"""Value rules on trip columns: missing numbers, incidents and cost per mile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment codes used by the incident rule (1 card, 4 dispute).
INCIDENT_PAYMENT_CARD = 1
INCIDENT_PAYMENT_DISPUTE = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass.  Spark orders NaN above every number,
    so a NaN distance would otherwise pass ``> 0``."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def incident_flag(
    payment_type_id: Column | str = "payment_type_id",
    fare_amount: Column | str = "fare_amount",
    tip_amount: Column | str = "tip_amount",
) -> Column:
    """1 for a disputed trip, a non-positive fare, or a card payment without tip.

    An unknown comparison (a null tip, say) does not make an incident.
    """
    pay = _col(payment_type_id)
    cond = (
        (pay == INCIDENT_PAYMENT_DISPUTE)
        | (_col(fare_amount) <= 0)
        | ((pay == INCIDENT_PAYMENT_CARD) & (_col(tip_amount) == 0))
    )
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def cost_per_mile(total_amount: Column | str, trip_distance: Column | str) -> Column:
    """Money per mile of one trip; null when the distance is zero."""
    return F.try_divide(_col(total_amount), _col(trip_distance))
