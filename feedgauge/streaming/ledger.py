"""A Parquet state table of micro-batch contributions, compacted to bound the number of directories."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.sources import storage
from feedgauge.sources.sinks import DATE_COLUMN, read_partitions, replace_partitions

# Once a key value has this many slots at the same compaction level, they are compacted into one.
FAN_IN = 8

_SLOT = "slot"
# Maps each key value to its active slots and their compaction levels (times their rows were compacted).
_Index = dict[str, dict[str, int]]


@dataclass(frozen=True)
class Ledger:
    """The table ``name`` in ``folder``, partitioned as ``<key>=<value>/slot=<number>`` and sorted by ``order``.

    Each batch saves an index of the active slots and writes only to slots that are free in the previous
    index. A batch replayed after a restart overwrites its own output without affecting data from
    committed batches. Key values (dates or integers) are passed as strings.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: StructType
    key: str = DATE_COLUMN
    order: tuple[str, ...] = ()

    def record(self, rows: DataFrame, batch_id: int) -> tuple[set[str], DataFrame]:
        """Write ``rows`` for ``batch_id`` and return their key values and the rows read back from storage."""
        index = self._index(batch_id - 1)
        new_slots = self._write(rows, index)
        updated_index = index | {
            value: index.get(value, {}) | {slot: 0} for value, slot in new_slots.items()
        }

        to_compact = {
            value: slots
            for value in new_slots
            if (slots := _select_slots_to_compact(index.get(value, {})))
        }
        for value, target_slot in (
            self._write(self._read(to_compact), updated_index) if to_compact else {}
        ).items():
            remaining_slots = {
                slot: level
                for slot, level in updated_index[value].items()
                if slot not in to_compact[value]
            }
            updated_index[value] = remaining_slots | {
                target_slot: max(to_compact[value].values()) + 1
            }

        storage.write_text(
            self.spark, self._index_path(batch_id), json.dumps(updated_index)
        )
        return set(new_slots), self._read(
            {value: [slot] for value, slot in new_slots.items()}
        )

    def read(self, values: Iterable[str], batch_id: int) -> DataFrame:
        """Read the rows for key ``values`` as of ``batch_id``, which must be the latest batch or the one before it."""
        index = self._index(batch_id)
        return self._read({value: index.get(value, {}) for value in values})

    def values(self) -> set[str]:
        """Return the key values written by any batch."""
        partition_dirs = storage.glob(
            self.spark, storage.join(self.folder, self.name), f"{self.key}=*"
        )
        return {
            storage.partition_value(partition_dir, self.key)
            for partition_dir in partition_dirs
        }

    def _write(self, rows: DataFrame, used_slots: _Index) -> dict[str, str]:
        """Write each key value's rows to its first slot not in ``used_slots`` and return the assigned slots."""
        values_by_slot: dict[int, list[str]] = {}
        for value, slots in used_slots.items():
            values_by_slot.setdefault(
                next(slot for slot in count() if str(slot) not in slots), []
            ).append(value)
        slot_exprs = [
            F.when(F.col(self.key).cast("string").isin(values), slot)
            for slot, values in values_by_slot.items()
        ]
        output_df = rows.select(
            *self.schema.names, F.coalesce(*slot_exprs, F.lit(0)).alias(_SLOT)
        )
        paths = replace_partitions(
            output_df, self.folder, self.name, [self.key, _SLOT], self.order
        )
        return {
            storage.partition_value(path, self.key): storage.partition_value(
                path, _SLOT
            )
            for path in paths
        }

    def _read(self, slots_by_value: Mapping[str, Iterable[str]]) -> DataFrame:
        paths = [
            f"{self.key}={value}/{_SLOT}={slot}"
            for value, slots in slots_by_value.items()
            for slot in slots
        ]
        return read_partitions(self.spark, self.folder, self.name, self.schema, paths)

    def _index(self, batch_id: int) -> _Index:
        return (
            json.loads(storage.read_text(self.spark, self._index_path(batch_id)))
            if batch_id >= 0
            else {}
        )

    def _index_path(self, batch_id: int) -> str:
        return storage.join(self.folder, self.name, f"_index_{batch_id % 2}.json")


def _select_slots_to_compact(slot_levels: dict[str, int]) -> dict[str, int]:
    full_levels = [
        level
        for level, slot_count in Counter(slot_levels.values()).items()
        if slot_count >= FAN_IN
    ]
    return {
        slot: level
        for slot, level in slot_levels.items()
        if level == min(full_levels, default=None)
    }
