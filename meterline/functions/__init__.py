"""Column expressions used by the operators (no Python UDFs)."""

from meterline.functions.numbers import (
    finite,
    number_text,
    phase_mean,
    round_half_even_exact,
    round_half_up,
    safe_double,
    with_safe_doubles,
)
from meterline.functions.times import (
    day_end,
    day_of,
    day_start,
    ntz,
    parse_display_time,
    parse_iso_time,
    reading_time,
    time_bucket,
)

__all__ = [
    "day_end", "day_of", "day_start", "finite", "ntz", "number_text", "parse_display_time",
    "parse_iso_time", "phase_mean", "reading_time", "round_half_even_exact", "round_half_up",
    "safe_double", "time_bucket", "with_safe_doubles",
]
