"""Apply a Python string function to a column through a batched Arrow UDF."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Python objects use several times more memory than Arrow values, so convert this many at a time.
VALUES_PER_BATCH = 256


def map_texts(
    column: Column | str, func: Callable[[str], object], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to each value of a string column, passing nulls as empty strings."""

    def map_batch(batch: pa.Array) -> pa.Array:
        batch = batch.fill_null("")
        results = [pa.array([], return_type)]
        for start in range(0, len(batch), VALUES_PER_BATCH):
            chunk = batch[start : start + VALUES_PER_BATCH].to_numpy(
                zero_copy_only=False
            )
            results.append(pa.array([func(text) for text in chunk], return_type))
        return pa.concat_arrays(results)

    return F.arrow_udf(map_batch, from_arrow_type(return_type))(column)
