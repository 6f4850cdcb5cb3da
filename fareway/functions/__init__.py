"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Time expressions work on ``timestamp_ntz`` wall-clock values
and never pass through the session time zone.
"""

from fareway.functions.months import (
    MONTH_PATTERN,
    month_key,
    month_start,
    months_predicate,
    source_month_of,
    validate_months,
)
from fareway.functions.timecols import (
    duration_micros,
    duration_minutes,
    pickup_date,
    pickup_hour,
    truncate_to_second,
)
from fareway.functions.trips import (
    INCIDENT_PAYMENT_CARD,
    INCIDENT_PAYMENT_DISPUTE,
    cost_per_mile,
    incident_flag,
    nan_to_null,
)
from fareway.functions.labels import (
    UNKNOWN_BOROUGH,
    UNKNOWN_ZONE,
    borough_or_default,
    decimal_text,
    thousands_text,
    zone_label,
    zone_name_or_default,
)

__all__ = [
    "MONTH_PATTERN",
    "INCIDENT_PAYMENT_CARD",
    "INCIDENT_PAYMENT_DISPUTE",
    "UNKNOWN_BOROUGH",
    "UNKNOWN_ZONE",
    "borough_or_default",
    "cost_per_mile",
    "decimal_text",
    "duration_micros",
    "duration_minutes",
    "incident_flag",
    "month_key",
    "month_start",
    "months_predicate",
    "nan_to_null",
    "pickup_date",
    "pickup_hour",
    "source_month_of",
    "thousands_text",
    "truncate_to_second",
    "validate_months",
    "zone_label",
    "zone_name_or_default",
]
