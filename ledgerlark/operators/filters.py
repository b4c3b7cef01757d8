"""The dashboard's optional filters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.dates import year_range

ALL = "All"


def _unset(value) -> bool:
    return value is None or value == ALL


@dataclass(frozen=True)
class DashboardFilter:
    """state, occupation and year, each a value or None; the preset's 'All' also means None."""

    state: str | None = None
    occupation: str | None = None
    year: int | str | None = None

    def normalized(self) -> "DashboardFilter":
        return DashboardFilter(
            None if _unset(self.state) else self.state,
            None if _unset(self.occupation) else self.occupation,
            None if _unset(self.year) else int(float(self.year)),
        )


def filter_apprentices(df: DataFrame, flt: DashboardFilter | None = None) -> DataFrame:
    """Rows matching every set filter; an unset filter adds no predicate and so keeps NULLs.

    Values compare exactly. The year filter is a half-open range on fiscal_year, which reaches
    the Parquet scan as pushed filters, unlike `year(fiscal_year) = y`.
    """
    flt = (flt or DashboardFilter()).normalized()
    if flt.state is not None:
        df = df.where(F.col("state") == F.lit(flt.state))
    if flt.occupation is not None:
        df = df.where(F.col("occupation") == F.lit(flt.occupation))
    if flt.year is not None:
        df = df.where(year_range("fiscal_year", flt.year))
    return df
