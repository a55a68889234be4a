"""Wide, sparse tables whose column names come from the data.

Spark's plan and row sizes grow with the column count, even for null columns. This module keeps
dynamic columns as map entries and builds each CSV line from the indexes of the populated ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.columns import free_names, literal

# Spark map lookups are linear scans, so the name-to-index map is split into buckets of about
# this size.
_KEYS_PER_BUCKET = 4


@dataclass(frozen=True)
class ScalarColumn:
    """A single named column."""

    name: str
    value: Column

    @property
    def names(self) -> Sequence[str]:
        return [self.name]

    def values(self) -> list[Column]:
        return [self.value]


@dataclass(frozen=True)
class MapColumns:
    """String columns backed by the map ``entries``, one per key in ``names`` (must be unique)."""

    names: Sequence[str]
    entries: Column

    def values(self) -> list[Column]:
        return [F.try_element_at(self.entries, F.lit(name)) for name in self.names]

    def csv_text(self) -> Column:
        """Serialize all cells as CSV text. Cost scales with the number of populated cells."""

        def to_indexed_cell(entry: Column) -> Column:
            return F.struct(
                self._position(entry.key).alias("at"), entry.value.alias("text")
            )

        indexed = F.transform(F.map_entries(self.entries), to_indexed_cell)
        populated = F.filter(
            indexed, lambda cell: cell.at.isNotNull() & cell.text.isNotNull()
        )

        def concat_cells(cells: Column) -> Column:
            def pad_commas(position: Column, prev_index: Column) -> Column:
                return F.repeat(
                    F.lit(","), position - F.zeroifnull(F.get(cells, prev_index).at)
                )

            fields = F.transform(
                cells,
                lambda cell, i: F.concat(
                    pad_commas(cell.at, i - 1), _escape_csv_cell(cell.text)
                ),
            )
            return F.concat_ws(
                "", fields, pad_commas(F.lit(len(self.names) - 1), F.size(cells) - 1)
            )

        return F.transform(F.array(F.sort_array(populated)), concat_cells)[0]

    def _position(self, key: Column) -> Column:
        buckets = [{} for _ in range(len(self.names) // _KEYS_PER_BUCKET + 1)]
        for position, name in enumerate(self.names):
            buckets[zlib.crc32(name.encode()) % len(buckets)][name] = position
        positions = literal(buckets, "array<map<string, int>>")
        return positions[(F.crc32(key) % len(buckets)).cast("int")][key]


@dataclass(frozen=True)
class SparseTable:
    """An ordered sequence of output ``columns`` defined over the DataFrame ``rows``."""

    rows: DataFrame
    columns: Sequence[ScalarColumn | MapColumns]

    @property
    def header(self) -> list[str]:
        """All column names, with a numeric suffix added to duplicates."""
        return free_names((name for group in self.columns for name in group.names), ())

    def dense(self) -> DataFrame:
        """Expand the table into a wide DataFrame. Suitable for up to a few thousand columns."""
        values = (value for group in self.columns for value in group.values())
        return self.rows.select(
            [value.alias(name) for value, name in zip(values, self.header)]
        )


def _escape_csv_cell(text: Column) -> Column:
    """Quote a CSV cell where needed. Empty strings are quoted to distinguish them from null."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'\A[^,"\r\n]++\z'), text).otherwise(quoted)
