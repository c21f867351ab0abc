"""One pass over ordered groups, for results that depend on all rows before."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pacepark.session import ship_package

# SQL names of the result types a scan may have.
_SQL_TYPES = {pa.int32(): "INT", pa.int64(): "LONG", pa.float64(): "DOUBLE", pa.bool_(): "BOOLEAN", pa.string(): "STRING"}


def scan_groups(rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], new_step: Callable[[], Callable],
                fields: dict[str, pa.DataType]) -> DataFrame:
    """Feed each group's rows, ordered, to a function of the group's own; return what it gives.

    ``new_step()`` makes that function when a group begins. It takes the columns
    of a row and returns the values of ``fields``, or None for no row. Spark
    shuffles and sorts the rows; a worker holds one Arrow batch and the state of
    one group.
    """
    at = [rows.columns.index(k) for k in keys]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, step = None, None
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                key = [row[i] for i in at]
                if key != group:
                    group, step = key, new_step()
                values = step(*row)
                if values is not None:
                    found.append(values)
            columns = zip(*found, strict=True) if found else [()] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values(), strict=True)], list(fields))

    ship_package(rows.sparkSession)
    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInArrow(scan, ", ".join(f"{name} {_SQL_TYPES[t]}" for name, t in fields.items()))

