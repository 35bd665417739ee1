"""Default parameters of the jobs."""

import datetime as dt

# Run date the jobs score at unless told otherwise: the last complete day of the feed.
DEFAULT_AS_OF = dt.date(2025, 6, 24)
# Load cut-off for point-in-time scoring: the end of the as_of run day, UTC.
DEFAULT_KNOWN_AT = "2025-06-25T00:00:00Z"
# The group whose report covers every product.
ALL_PRODUCTS = "All products"
