"""Caller-supplied job steps: named DataFrame transforms and SQL queries over aliased inputs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake.functions.dates import utc_now
from snapshot_lake.operators import refine
from snapshot_lake.schemas import quote_name

Step = Callable[..., DataFrame]


def utc_date_sql(column: str) -> str:
    """Return a SQL expression for a timestamp's UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({column}) / 86400) AS INT))"


AGE_SINCE_PROCESSING_SQL = f"SELECT *, datediff(:today, {utc_date_sql('t.processed_at')}) AS dias_desde_pregao FROM t"


def stamp_processing_time(
    rows: DataFrame, now: dt.datetime | None = None, column: str = "processed_at"
) -> DataFrame:
    """Add the same processing timestamp to every row, defaulting to the current time."""
    return rows.withColumn(column, F.lit(now or utc_now()))


def rename_columns(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns. Unlike Spark, raise on a missing column, since that is almost always a typo."""
    missing_cols = set(names).difference(rows.columns)
    if missing_cols:
        raise ValueError(f"Cannot rename the missing columns {sorted(missing_cols)}.")
    return rows.withColumnsRenamed(dict(names))


def select_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by their literal names, which may contain dots and brackets."""
    return rows.select(*map(quote_name, names))


NAMED_STEPS: Mapping[str, Step] = {
    "stamp_processing_time": stamp_processing_time,
    "rename_columns": rename_columns,
    "select_columns": select_columns,
    "plain_names": refine.with_plain_names,
    "keep_share_classes": refine.keep_share_classes,
    "drop_null_class": refine.drop_null_class,
    "numeric_quantity": refine.with_numeric_quantity,
    "age": refine.with_age,
    "on_date": refine.on_date,
}


def apply_step(rows: DataFrame, step: str | Step, **parameters: Any) -> DataFrame:
    """Apply a step from ``NAMED_STEPS`` or any DataFrame-to-DataFrame function."""
    if isinstance(step, str):
        if step not in NAMED_STEPS:
            raise ValueError(
                f"Unknown step {step!r}; choose from {sorted(NAMED_STEPS)}."
            )
        step = NAMED_STEPS[step]
    return rows.transform(step, **parameters)


def apply_sql(
    query: str, inputs: Mapping[str, DataFrame], **parameters: Any
) -> DataFrame:
    """Run a SELECT with each input exposed as a table under its alias and ``:name`` bound as a parameter.

    The aliases are CTEs scoped to the query, so concurrent jobs can use the same names.
    """
    dfs = {f"input_{i}": df for i, df in enumerate(inputs.values())}
    ctes = ", ".join(
        f"{quote_name(alias)} AS (SELECT * FROM {{{name}}})"
        for alias, name in zip(inputs, dfs)
    )
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    spark = next(iter(dfs.values())).sparkSession
    return spark.sql(
        f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)",
        args=parameters or None,
        **dfs,
    )


def add_processing_time_and_age(
    rows: DataFrame,
    query: str = AGE_SINCE_PROCESSING_SQL,
    now: dt.datetime | None = None,
    today: dt.date | None = None,
) -> DataFrame:
    """Add ``processed_at``, then run ``query`` with the rows aliased as ``t`` and ``:today`` bound as a parameter."""
    current_time = utc_now()
    timestamped = apply_step(rows, "stamp_processing_time", now=now or current_time)
    return apply_sql(query, {"t": timestamped}, today=today or current_time.date())
