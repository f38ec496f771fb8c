"""Default time and location settings for jobs."""

from datetime import datetime

BIN_MINUTES = 15

# The modelled period; its end is exclusive.
PERIOD_START = datetime(2025, 1, 1)
PERIOD_END = datetime(2025, 4, 1)

# Bins before the cutoff form the training set; the rest form the test set.
CUTOFF = datetime(2025, 2, 15)
VALIDATION_START = datetime(2025, 2, 1)
FOLD_CUTOFFS = (datetime(2025, 2, 1), datetime(2025, 2, 15), datetime(2025, 3, 1))

# The location ID used for citywide weather, and the time zone of trip timestamps.
CITY_LOCATION = "city"
CITY_TIMEZONE = "America/New_York"
