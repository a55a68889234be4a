"""Fixed-size sketch of key frequencies, used to detect skew.

Joins and aggregations need to know their hot keys before they are planned. A sketch is a single
aggregate, so it can be collected as an observed metric while the rows are written or validated.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Maximum number of keys a sketch reports; any unreported key has under 0.4% of the rows.
MAX_HEAVY_HITTERS = 256
# With this many counters, each count's error is below _MAX_ERROR as a fraction of all rows.
_COUNTERS, _MAX_ERROR = 3000, 0.002


@dataclass(frozen=True)
class KeySketch:
    """Total row count (``rows``) and estimated heavy-hitter counts by key hash (``heaviest``)."""

    rows: int = 0
    heaviest: Counter[int] = field(default_factory=Counter)

    @staticmethod
    def metric(*keys: Column | str, where: Column | None = None) -> Column:
        """Build the aggregate that ``from_metric`` parses, over the rows matching ``where``."""
        hashed = (
            F.xxhash64(*keys) if where is None else F.when(where, F.xxhash64(*keys))
        )
        top_k = F.call_function(
            "approx_top_k", hashed, F.lit(MAX_HEAVY_HITTERS), F.lit(_COUNTERS)
        )
        return F.struct(F.count(hashed).alias("rows"), top_k.alias("top"))

    @classmethod
    def from_metric(cls, value: Row) -> KeySketch:
        counts = {
            hashed: count for hashed, count in value.top or () if hashed is not None
        }
        return cls(value.rows, Counter(counts))

    @classmethod
    def take(cls, df: DataFrame, *keys: Column | str) -> KeySketch:
        """Compute a sketch of ``df`` in a separate pass that reads only the key columns."""
        return cls.from_metric(df.select(cls.metric(*keys)).first()[0])

    def __add__(self, other: KeySketch) -> KeySketch:
        return KeySketch(self.rows + other.rows, self.heaviest + other.heaviest)

    @property
    def most_rows(self) -> float:
        """Upper bound on the row count of any single key."""
        margin = self.rows * (1 / MAX_HEAVY_HITTERS + _MAX_ERROR)
        return min(self.rows, max(self.heaviest.values(), default=0) + margin)
