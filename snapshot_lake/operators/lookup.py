"""Key lookups that use Parquet predicate pushdown to skip non-matching data."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_lake.operators import skew

MAX_LISTED_KEYS = 200
# Spark pushes IN lists up to this size down to Parquet as equality predicates, and longer ones only as a min/max range.
_VALUES_PER_LIST = 10


def isin_with_pushdown(column: Column, values: Iterable) -> Column:
    """Build an ``isin`` predicate optimized for Parquet pushdown. Nulls in ``values`` are ignored."""
    values = sorted(set(values) - {None})
    chunk_size = _VALUES_PER_LIST if len(values) <= MAX_LISTED_KEYS else len(values)
    predicates = (
        column.isin(values[start : start + chunk_size])
        for start in range(0, len(values), chunk_size)
    )
    return functools.reduce(operator.or_, predicates, F.lit(False))


class KeyFilter:
    """Filter rows by any number of keys, using null-safe equality on all key columns.

    Small key sets are pushed down as IN lists and large ones as ranges. In both cases a join does the exact match.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._keys = keys
        self.columns = keys.columns

    @functools.cached_property
    def may_match(self) -> Column:
        """A pushdown predicate that is true for every matching row and for any row whose key columns are all null."""
        if self._few is not None:
            predicates = [
                isin_with_pushdown(F.col(name), self._few[name].to_pylist())
                for name in self.columns
            ]
        else:
            bounds = self._keys.agg(
                *(F.struct(F.min(name), F.max(name)) for name in self.columns)
            ).first()
            predicates = [
                F.col(name).between(F.lit(low), F.lit(high))
                for name, (low, high) in zip(self.columns, bounds)
            ]
        return functools.reduce(
            operator.and_,
            (
                predicate | F.isnull(name)
                for predicate, name in zip(predicates, self.columns)
            ),
        )

    def matching(self, df: DataFrame) -> DataFrame:
        return skew.filter_by_keys(
            df.where(self.may_match), self._table, "left_semi", self._count
        )

    def others(self, df: DataFrame) -> DataFrame:
        return skew.filter_by_keys(df, self._table, "left_anti", self._count)

    def leave_rows_in_place(self) -> bool:
        """Return True if ``matching`` and ``others`` are guaranteed not to shuffle their input."""
        return self._count <= skew.MAX_BROADCAST_KEYS

    def is_empty(self) -> bool:
        return self._few is not None and not len(self._few)

    @functools.cached_property
    def _few(self) -> pa.Table | None:
        collected_keys = self._keys.limit(MAX_LISTED_KEYS + 1).toArrow()
        return collected_keys if len(collected_keys) <= MAX_LISTED_KEYS else None

    @functools.cached_property
    def _count(self) -> int:
        return self._keys.count() if self._few is None else len(self._few)

    @functools.cached_property
    def _table(self) -> DataFrame:
        return (
            self._keys
            if self._few is None
            else self._keys.sparkSession.createDataFrame(self._few)
        )
