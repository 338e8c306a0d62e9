"""Default parameter values for the built-in queries."""

from datetime import datetime

AS_OF = datetime(2016, 7, 1)
MAX_LIST_SIZE = 100
SHORT_WINDOW_DAYS = 14
LONG_WINDOW_DAYS = 90
