"""Column functions: text cleaning, measure parsing, labels, rounding, JSON."""

from podium.functions.labels import default_label
from podium.functions.measures import exact_decimal, is_valid_measure, parse_measure
from podium.functions.messages import decode_fields, decode_json, encode_message
from podium.functions.text import STRIP_PATTERN, strip_characters

__all__ = [
    "STRIP_PATTERN",
    "decode_fields",
    "decode_json",
    "default_label",
    "encode_message",
    "exact_decimal",
    "is_valid_measure",
    "parse_measure",
    "strip_characters",
]
