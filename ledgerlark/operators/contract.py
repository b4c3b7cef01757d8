"""The schema contract: which raw columns to keep, under which names, converted how.

A contract is an ordered list of column specs. Conforming a set of records is one `select`:
every spec looks its raw column up by exact name in the record's own header, so files whose
columns are reordered, missing or extra need no special handling, and a missing column gives a
typed NULL. A converter is any whole-column function `Column -> Column`; built-in functions keep
it on the JVM, and a `pandas_udf` is accepted too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.functions.dates import parse_date_mdy, parse_datetime_to_date
from ledgerlark.functions.numbers import cast_number
from ledgerlark.sources.csv_text import cells_under, data_records

Converter = Callable[[Column], Column]

_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "date": T.DateType(), "boolean": T.BooleanType(),
}


def spark_type(name: str) -> T.DataType:
    return _TYPES[name]


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    source: str
    dtype: str = "string"
    convert: Converter | None = None

    def column(self) -> Column:
        raw = cells_under(self.source)
        value = self.convert(raw) if self.convert is not None else raw
        return value.try_cast(self.dtype).alias(self.name)


@dataclass(frozen=True)
class Contract:
    columns: tuple[ColumnSpec, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def sources(self) -> list[str]:
        return [c.source for c in self.columns]

    def schema(self, extra: Sequence[tuple[str, str]] = ()) -> T.StructType:
        fields = [T.StructField(c.name, spark_type(c.dtype)) for c in self.columns]
        fields += [T.StructField(n, spark_type(t)) for n, t in extra]
        return T.StructType(fields)

    def with_converter(self, name: str, convert: Converter, dtype: str | None = None) -> "Contract":
        """A copy in which column `name` uses `convert` (and optionally a new type)."""
        if name not in self.names:
            raise KeyError(f"no contract column {name!r}")
        cols = tuple(replace(c, convert=convert, dtype=dtype or c.dtype) if c.name == name else c
                     for c in self.columns)
        return Contract(cols)


# The apprentice contract: output name, raw header (matched exactly), type and converter.
APPRENTICE_CONTRACT = Contract((
    ColumnSpec("apprentice_number", "APPRENTICE_NUMBER"),
    ColumnSpec("program_number", "Program Number"),
    ColumnSpec("occupation", "Occupation"),
    ColumnSpec("industry", "Industry"),
    ColumnSpec("naics_code", "NAICS_CD"),
    ColumnSpec("exit_date", "Exit Date", "date", parse_date_mdy),
    ColumnSpec("start_date", "Start Date", "date", parse_datetime_to_date),
    ColumnSpec("state", "HUD_STATE (program location)"),
    ColumnSpec("region", "Region"),
    ColumnSpec("sex", "Sex"),
    ColumnSpec("race", "Race"),
    ColumnSpec("age", "Age Cohort"),
    ColumnSpec("apprentice_status_code", "Apprentice Status Code"),
    ColumnSpec("new_apprentice", "NEW_APPR", "int", cast_number),
    ColumnSpec("fiscal_year", "Fiscal Year", "date", parse_date_mdy),
    ColumnSpec("total_apprentice_number", "Total_apprentice_num", "int", cast_number),
))

SNAPSHOT_COLUMNS = APPRENTICE_CONTRACT.names + ["source_file"]
SNAPSHOT_SCHEMA = APPRENTICE_CONTRACT.schema(extra=[("source_file", "string")])


def conform(parsed: DataFrame, contract: Contract = APPRENTICE_CONTRACT) -> DataFrame:
    """Records of loaded files, conformed to the contract, with their file's base name.

    Short records give NULLs for their missing cells and surplus cells are ignored. Rows keep
    their multiplicity: nothing is deduplicated.
    """
    return data_records(parsed).select(*[c.column() for c in contract.columns],
                                       F.col("source_file"))


def empty_snapshot(spark, contract: Contract = APPRENTICE_CONTRACT) -> DataFrame:
    return spark.createDataFrame([], contract.schema(extra=[("source_file", "string")]))
