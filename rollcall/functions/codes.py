"""Attendance code policy: how a daily code counts toward enrolment and presence.

The default policy is the network's: no mark or an empty code is present, the
listed excused and tardy codes are present, ``H`` is a half day, ``D`` is not
counted as enrolled, and every other code (including lower case and padded
variants) is absent. Codes compare exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CodePolicy:
    """Which codes count as present, half present, or not enrolled."""

    # Codes that count as a full day present ('' is a mark with an empty code).
    present_codes: tuple[str, ...] = ("", "T", "E", "I", "L")
    # Codes that count as half a day present.
    half_codes: tuple[str, ...] = ("H",)
    # Codes that take the day out of enrolment.
    not_enrolled_codes: tuple[str, ...] = ("D",)
    # Stored spellings repaired to their code: some schools store tardy as 'true'.
    repairs: tuple[tuple[str, str], ...] = (("true", "T"),)


DEFAULT_POLICY = CodePolicy()


def repair_code(code: Column, policy: CodePolicy = DEFAULT_POLICY) -> Column:
    """Map stored spellings back to their code (``'true'`` becomes ``'T'``); other values unchanged."""
    out = code
    for stored, fixed in policy.repairs:
        out = F.when(code == F.lit(stored), F.lit(fixed)).otherwise(out)
    return out


def enrolled_of(code: Column, policy: CodePolicy = DEFAULT_POLICY) -> Column:
    """1 unless the (repaired) code takes the day out of enrolment; NULL code counts as enrolled."""
    return F.when(code.isin(*policy.not_enrolled_codes), F.lit(0)).otherwise(F.lit(1)).cast("int")


def present_of(code: Column, policy: CodePolicy = DEFAULT_POLICY) -> Column:
    """1.0 for no mark and present codes, 0.5 for half days, 0.0 for every other code."""
    return (
        F.when(code.isNull() | code.isin(*policy.present_codes), F.lit(1.0))
        .when(code.isin(*policy.half_codes), F.lit(0.5))
        .otherwise(F.lit(0.0))
        .cast("double")
    )


def absent_of(present: Column, enrolled: Column) -> Column:
    """``(1 - present) * enrolled``: the absent share of an enrolled day."""
    return ((F.lit(1.0) - present) * enrolled).cast("double")
