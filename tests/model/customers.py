"""Reference model for customer features."""

from statistics import mean

ATTRIBUTE_SOURCE_COLUMNS = {
    "name": "name_raw",
    "phone": "phone_clean",
    "last_channel": "channel",
    "last_team": "team",
    "province": "province",
}
