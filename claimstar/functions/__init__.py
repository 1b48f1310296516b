"""Column expressions: text folding, money and count parsing, rates and display
formats, and the Windows-1252 repair of Latin-1 decoded text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from claimstar.functions.charset import repair_windows_1252
from claimstar.functions.money import (
    dollars_text,
    parse_amount,
    parse_count,
    parse_whole_number,
    percent,
    percent_text,
    ratio,
    weighted,
)
from claimstar.functions.text import fold, trim_spaces

__all__ = [
    "dollars_text", "fold", "parse_amount", "parse_count", "parse_whole_number", "percent",
    "percent_text", "ratio", "repair_windows_1252", "trim_spaces", "weighted",
]
