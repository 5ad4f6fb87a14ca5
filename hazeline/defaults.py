"""Default report parameters. Each can be overridden at the call site."""

from hazeline.functions.calendar import HOUR_MS
from hazeline.operators.filters import TimeRange

# The reporting year: 2020 in UTC, excluding its last second.
REPORT_YEAR = TimeRange(1577836800000, 1609459199000)

# Counties included in the year-over-year report.
LISTED_COUNTIES = (
    "G0600570",
    "G0600610",
    "G0600170",
    "G0601150",
    "G0600070",
    "G0600910",
    "G0601010",
    "G0800690",
    "G0801230",
    "G0800130",
)

# Row limits for the county rankings and the year-over-year report.
TOP_COUNTIES = 10
TOP_CHANGES = 25

# AQI above the threshold is unhealthy; the scale runs from 0 to AQI_SCALE_MAX.
UNHEALTHY_AQI_THRESHOLD = 100
AQI_SCALE_MAX = 500

# A live feed message is late if it is received more than 72 hours after its event time.
MAX_DELAY_MS = 72 * HOUR_MS
