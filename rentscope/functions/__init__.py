"""Column expressions used by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation.
"""

from rentscope.functions.numeric import (
    EARTH_RADIUS_M,
    PRICE_BAND_EDGES,
    PRICE_BAND_LABELS,
    PRICE_CLASS_COLOURS,
    NO_DATA_CLASS,
    degree_distance,
    inverse_mercator_lat,
    inverse_mercator_lon,
    mercator_x,
    mercator_y,
    occupancy_rate,
    price_band,
    price_class,
    round_half_even,
    round_to_int,
)
from rentscope.functions.parse import (
    QUARTER_SEASONS,
    SEASON_ORDER,
    encode_superhost,
    encode_tf,
    fill_unknown,
    flag_missing,
    parse_bathrooms,
    parse_date,
    parse_price,
    period_key,
    season_of,
)
from rentscope.functions.text import (
    KEEP_TEXT_PATTERN,
    clean_text,
    normalize_amenity,
    normalize_area_name,
)

__all__ = [
    "EARTH_RADIUS_M",
    "PRICE_BAND_EDGES",
    "PRICE_BAND_LABELS",
    "PRICE_CLASS_COLOURS",
    "NO_DATA_CLASS",
    "QUARTER_SEASONS",
    "SEASON_ORDER",
    "KEEP_TEXT_PATTERN",
    "clean_text",
    "degree_distance",
    "encode_superhost",
    "encode_tf",
    "fill_unknown",
    "flag_missing",
    "inverse_mercator_lat",
    "inverse_mercator_lon",
    "mercator_x",
    "mercator_y",
    "normalize_amenity",
    "normalize_area_name",
    "occupancy_rate",
    "parse_bathrooms",
    "parse_date",
    "parse_price",
    "period_key",
    "price_band",
    "price_class",
    "round_half_even",
    "round_to_int",
    "season_of",
]
