"""Staging: one typed, trimmed row per raw row.

A staging spec maps each business column to a kind (``string``, ``timestamp``,
``date``, ``money``, ``integer``, ``geo``). Staging is a pure projection - no
filter, join or dedupe - so it fuses into the scan's code-generated stage and
the parquet reader only loads the columns a downstream query keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.parse import PARSERS


def stage(df: DataFrame, spec: dict[str, str], keep: tuple[str, ...] = ("_row_id",)) -> DataFrame:
    """Type and trim ``df`` by ``spec``; columns in ``keep`` pass through untouched."""
    cols = [F.col(c) for c in keep if c in df.columns]
    for name, kind in spec.items():
        cols.append(PARSERS[kind](F.col(name)).alias(name))
    return df.select(*cols)
