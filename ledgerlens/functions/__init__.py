"""Column expressions and small DataFrame helpers used by the operators."""

from ledgerlens.functions.money import is_number, parse_money
from ledgerlens.functions.ranking import global_row_number

__all__ = ["global_row_number", "is_number", "parse_money"]
