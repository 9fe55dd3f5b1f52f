"""Column functions: text to typed values, normalisation, rounding and ISO text."""

from pricelab.functions.scalar import (
    calendar_parts,
    iso_date,
    iso_timestamp,
    normalize_category,
    normalize_commodity,
    shortest_number,
    time_literal,
    parse_cell_price,
    parse_date,
    parse_price,
    parse_scraped_at,
    round4,
    round_half_up,
    strip_edge_space,
)

__all__ = [
    "calendar_parts",
    "iso_date",
    "iso_timestamp",
    "normalize_category",
    "normalize_commodity",
    "shortest_number",
    "time_literal",
    "parse_cell_price",
    "parse_date",
    "parse_price",
    "parse_scraped_at",
    "round4",
    "round_half_up",
    "strip_edge_space",
]
