"""Column functions: lane standardization, registration flag, exact rounding, calendar labels."""

from lanelens.functions.calendar import bucket, month_end, month_start, week_end
from lanelens.functions.lanes import (
    GENRE_TITLES,
    PERSONALISED_LANES,
    VALID_LANE_PATTERN,
    is_valid_lane,
    standardize_lane_type,
)
from lanelens.functions.numbers import half_up_hundredths, rate_pct, ratio_or, share_2dp
from lanelens.functions.users import registration_flag

__all__ = [
    "GENRE_TITLES",
    "PERSONALISED_LANES",
    "VALID_LANE_PATTERN",
    "bucket",
    "half_up_hundredths",
    "is_valid_lane",
    "month_end",
    "month_start",
    "rate_pct",
    "ratio_or",
    "registration_flag",
    "share_2dp",
    "standardize_lane_type",
    "week_end",
]
