"""The parking service's default arguments and limits, and the fixed strings that its clients expect."""

# Default search arguments.
DEFAULT_STATUS = "VACANT"
DEFAULT_LIMIT = 5
DEFAULT_RADIUS_METERS = 500
DEFAULT_STREET_LIST_LIMIT = 20

# Maximum rows per request to each feed, and the retention period for landed batches.
EVENTS_PER_POLL = 1_000
METERS_PER_FETCH = 50_000
RETENTION_DAYS = 30

# Appended to a user-entered address before geocoding.
CITY_SUFFIX = ", LOS ANGELES, CA"

# Placeholder addresses for unlabelled spaces: the first for street and block results, the second for proximity search.
UNKNOWN_LOCATION = "Unknown Location"
UNKNOWN_LABEL = "Unknown"

# Fallback messages for an unresolved address and for an assistant reply without text.
UNKNOWN_ADDRESS = (
    "Could not find coordinates for address: %s. Try adding 'St' or 'Ave'."
)
NO_SPOTS_MESSAGE = "I couldn't find any spots matching that description."
