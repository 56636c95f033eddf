"""Column expressions (validation, location fill, hosts, phones, distances)."""

from strata.functions.columns import (
    blank_to,
    fill_locations,
    haversine_km,
    invalid_key,
    latest_first_key,
    nulls_last_key,
    phone_key,
    same_values,
    too_short,
    uuid_shaped,
    valid_coordinates,
    website_host,
)

__all__ = [
    "blank_to",
    "fill_locations",
    "haversine_km",
    "invalid_key",
    "latest_first_key",
    "nulls_last_key",
    "phone_key",
    "same_values",
    "too_short",
    "uuid_shaped",
    "valid_coordinates",
    "website_host",
]
