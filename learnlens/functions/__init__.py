"""Column expressions: text, time, number and business-rule functions.

Every function here returns a native Spark Column, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from learnlens.functions.numbers import (integer_text, ratio, round_to, safe_cast, scale,
                                         square_root, strip_white_space)
from learnlens.functions.registry import register_functions
from learnlens.functions.rules import (binary_label, country_group, has_passed, is_top_grade,
                                       tier_points)
from learnlens.functions.text import normalize_text, split_field, token_array, tokenize
from learnlens.functions.time import (MONTH_NAMES, date_label, month_name, month_number,
                                      parse_log_datetime, parse_view_datetime)

__all__ = [
    "integer_text", "ratio", "round_to", "safe_cast", "scale", "square_root", "strip_white_space",
    "register_functions", "binary_label", "country_group", "has_passed", "is_top_grade",
    "tier_points", "normalize_text", "split_field", "token_array", "tokenize", "MONTH_NAMES",
    "date_label", "month_name", "month_number", "parse_log_datetime", "parse_view_datetime",
]
