"""Exact sums and differences of amounts rounded to four decimal places, as Spark SQL expressions.

:class:`DecimalArithmetic` covers all realistic amounts. :class:`WideDecimalArithmetic` is slower but
covers the full double range, so a mistyped amount causes neither overflow nor loss of precision.
Both representations compare and sort in numeric order.
"""

import re
from dataclasses import dataclass
from typing import Self

from filingworks.functions.expressions import with_sql_columns
from filingworks.operators.ordered import OrderedGroups

_AMOUNT_PLACEHOLDER = re.compile(r"\{(\w+)\}")
_LIMB_DIGITS = 24
_LIMB_TYPE = "DECIMAL(38, 0)"
_LIMB_BASE = f"{10**_LIMB_DIGITS}BD"


class DecimalArithmetic:
    """Represents amounts below ``LIMIT`` as Spark decimals, with enough precision to sum 10^13 of them."""

    LIMIT = 1e20
    zero = "0"

    def of(self, double_expr: str) -> str:
        """Convert a non-negative double to an exact amount, rounding half up."""
        return f"CAST({double_expr} AS DECIMAL(27, 4))"

    def as_double(self, amount: str) -> str:
        """Convert a non-negative amount to the nearest double."""
        return f"double({amount})"

    def combined(self, formula: str) -> str:
        """Render ``formula`` as SQL. It may only add and subtract amount columns, written as ``{name}``."""
        return _AMOUNT_PLACEHOLDER.sub(r"\1", formula)

    def running_sum(self, groups: OrderedGroups, **amounts: str) -> OrderedGroups:
        """Apply :meth:`OrderedGroups.running_sum` to exact amounts."""
        return groups.running_sum(**amounts)


@dataclass(frozen=True)
class WideDecimalArithmetic(DecimalArithmetic):
    """Represents amounts scaled by 10^4 as big-endian arrays of 24-digit limbs. Only the first limb can be negative."""

    n_limbs: int

    @classmethod
    def up_to(cls, max_amount: float) -> Self:
        """Create an instance with enough limbs to sum 10^14 amounts as large as ``max_amount``."""
        return cls(1 + (len(str(int(max_amount))) + 4 + 14) // _LIMB_DIGITS)

    @property
    def zero(self) -> str:
        return self._per_limb("0")

    def of(self, double_expr: str) -> str:
        mantissa, exponent = (
            f"split_part(string({double_expr}), 'E', {part})" for part in (1, 2)
        )
        decimal_digits = f"replace(string({super().of(double_expr)}), '.')"
        digits = f"IF({double_expr} < {self.LIMIT}D, {decimal_digits}, rpad(replace({mantissa}, '.'), int({exponent}) + 5, '0'))"
        padded = f"lpad({digits}, {self.n_limbs * _LIMB_DIGITS}, '0')"
        return self._per_limb(
            f"substr({padded}, 1 + limb * {_LIMB_DIGITS}, {_LIMB_DIGITS})"
        )

    def as_double(self, amount: str) -> str:
        return f"double(array_join(transform({amount}, part -> lpad(string(part), {_LIMB_DIGITS}, '0')), '') || 'E-4')"

    def combined(self, formula: str) -> str:
        return self._carried(
            self._per_limb(_AMOUNT_PLACEHOLDER.sub(r"\1[limb]", formula))
        )

    def running_sum(self, groups: OrderedGroups, **amounts: str) -> OrderedGroups:
        limbs_by_name = {
            name: {f"{name}_{i}": f"{amount}[{i}]" for i in range(self.n_limbs)}
            for name, amount in amounts.items()
        }
        limb_columns = {
            column: limb
            for limbs in limbs_by_name.values()
            for column, limb in limbs.items()
        }
        summed = groups.running_sum(**limb_columns)
        totals = {
            name: self._carried(f"array({', '.join(limbs)})")
            for name, limbs in limbs_by_name.items()
        }
        return summed.transform(
            lambda df: with_sql_columns(df, **totals).drop(*limb_columns)
        )

    def _per_limb(self, limb_expr: str) -> str:
        return f"transform(sequence(0, {self.n_limbs - 1}), limb -> CAST({limb_expr} AS {_LIMB_TYPE}))"

    def _carried(self, limbs: str) -> str:
        """Propagate carries and borrows, starting from the least significant limb."""
        remainder = f"pmod(done[0], {_LIMB_BASE})"
        carry_step = f"concat(array(next + (done[0] - {remainder}) DIV {_LIMB_BASE}, {remainder}), slice(done, 2, {self.n_limbs}))"
        empty_array = f"CAST(array() AS ARRAY<{_LIMB_TYPE}>)"
        return f"aggregate(reverse({limbs}), {empty_array}, (done, next) -> IF(size(done) = 0, array(next), {carry_step}))"
