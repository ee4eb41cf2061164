"""Column expressions used by the operators: numerals, name keys, records, age and rates."""

from panelwright.functions.numerals import nan_to_null, numeral, trim_ws
from panelwright.functions.names import name_key
from panelwright.functions.records import record_part
from panelwright.functions.rates import ratio_with_infinity, capped_ratio

__all__ = [
    "nan_to_null", "numeral", "trim_ws", "name_key", "record_part",
    "ratio_with_infinity", "capped_ratio",
]
