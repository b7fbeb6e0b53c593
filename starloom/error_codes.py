"""Error codes recorded in the error log."""

CONFLICTING_KEY = -1
MISSING_VALUE = -1400
VALUE_ERASED = -1407
NEGATIVE_AMOUNT = -2290
OUTSIDE_CALENDAR = -2291
UNREADABLE_VALUE = -6502
UNREADABLE_FILE = -29913
