"""Sharding through fixed virtual slots and a versioned slot-to-shard map.

A record's slot never changes. Rebalancing updates only the map and moves no more slots than necessary.
Slots are grouped into families: the text hash selects the family and the id hash a slot within it.
A family moves as a unit, which co-locates identical texts. Oversized families move slot by slot to
handle skew, so shards stay balanced even if copies of one text make up a third of the table.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prevalens.llm.corpus import text_as_bytes, doc_id_column, store, text_or_empty
from prevalens.operators.ranking import with_position
from prevalens.sources.filesystem import find

# A family larger than this fraction of the target shard size is split.
_HEAVY_LOAD_FRACTION = 0.5

# A group of slots that move together, as (total bytes, slots).
_Unit = tuple[int, tuple[int, ...]]


def record_size(text_col: str) -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus one byte for the record separator."""
    return F.octet_length(text_or_empty(text_col)).cast("long") + 1


@dataclass(frozen=True)
class SlotMap:
    """A mapping from virtual slot to shard. Its size depends only on the number of slots, not on the data."""

    version: int
    shards: int
    family_slots: int
    owners: tuple[int, ...]

    @classmethod
    def initial(
        cls, shards: int, families: int = 1024, family_slots: int = 16
    ) -> "SlotMap":
        """Assign families to shards round-robin. ``family_slots`` should exceed the largest shard count ever needed."""
        if min(shards, families, family_slots) < 1:
            raise ValueError("shards, families and family_slots must be positive")
        owners = tuple(
            slot // family_slots % shards for slot in range(families * family_slots)
        )
        return cls(0, shards, family_slots, owners)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load a saved version, by default the latest complete one. Return ``None`` if there is none."""
        success_markers = find(
            spark,
            path,
            f"{'v*' if version is None else _version_dir(version)}/_SUCCESS",
        )
        if not success_markers:
            return None
        row = spark.read.parquet(success_markers[-1].removesuffix("/_SUCCESS")).first()
        return cls(row.version, row.shards, row.family_slots, tuple(row.owners))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write this version to its own subdirectory. Earlier versions are immutable."""
        writer = self._row(spark).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{path}/{_version_dir(self.version)}")

    def slot_of(self, id_col: str = "doc_id", text_col: str = "text") -> Column:
        family = F.pmod(
            F.xxhash64(text_or_empty(text_col)),
            F.lit(len(self.owners) // self.family_slots),
        )
        slot_offset = F.pmod(
            F.xxhash64(doc_id_column(id_col)), F.lit(self.family_slots)
        )
        return (family * self.family_slots + slot_offset).cast("int")

    def shard_of(self, slot: Column) -> Column:
        return F.get(self._owner_array(), slot)

    def rebalanced(
        self, slot_bytes: Mapping[int, int], shards: int, tolerance: float = 0.001
    ) -> "SlotMap":
        """Return the next version, with slots reassigned to balance bytes across ``shards`` shards.

        Slots of removed shards go to the least loaded shard. Slots then move from more loaded shards to the
        least loaded, until the gap is within ``tolerance`` times the target load or no move reduces it.
        """
        if shards < 1:
            raise ValueError("shards must be positive")
        target_load = sum(slot_bytes.values()) / shards
        shard_units: list[list[_Unit]] = [[] for _ in range(shards)]
        loads = [0] * shards

        def assign_unit(unit: _Unit, shard: int) -> None:
            insort(shard_units[shard], unit)
            loads[shard] += unit[0]

        assignments = [
            (self.owners[unit[1][0]], unit)
            for unit in self._units(slot_bytes, target_load * _HEAVY_LOAD_FRACTION)
        ]
        for owner, unit in sorted(
            assignments, key=lambda item: (item[0] >= shards, -item[1][0])
        ):
            assign_unit(
                unit,
                (
                    owner
                    if owner < shards
                    else min(
                        range(shards), key=lambda s: (loads[s], len(shard_units[s]))
                    )
                ),
            )
        while move := _find_best_move(shard_units, loads, target_load, tolerance):
            source_shard, index, dest_shard = move
            unit = shard_units[source_shard].pop(index)
            loads[source_shard] -= unit[0]
            assign_unit(unit, dest_shard)

        owners = {
            slot: shard
            for shard in range(shards)
            for _, slots in shard_units[shard]
            for slot in slots
        }
        return replace(
            self,
            version=self.version + 1,
            shards=shards,
            owners=tuple(map(owners.get, sorted(owners))),
        )

    def _units(
        self, slot_bytes: Mapping[int, int], split_threshold: float
    ) -> Iterator[_Unit]:
        for first_slot in range(0, len(self.owners), self.family_slots):
            family = tuple(range(first_slot, first_slot + self.family_slots))
            sizes = [slot_bytes.get(slot, 0) for slot in family]
            if (
                sum(sizes) > split_threshold
                or len({self.owners[slot] for slot in family}) > 1
            ):
                yield from ((size, (slot,)) for size, slot in zip(sizes, family))
            else:
                yield sum(sizes), family

    def _owner_array(self) -> Column:
        # A single string is constant-folded by the optimiser; thousands of literals would each cost a JVM call.
        return F.split(F.lit(",".join(map(str, self.owners))), ",").cast("array<int>")

    def _row(self, spark: SparkSession) -> DataFrame:
        metadata_cols = [
            F.lit(getattr(self, name)).alias(name)
            for name in ("version", "shards", "family_slots")
        ]
        return spark.range(1, numPartitions=1).select(
            *metadata_cols, self._owner_array().alias("owners")
        )


def _version_dir(version: int) -> str:
    return f"v{version:08d}"


def _find_best_move(
    shard_units: list[list[_Unit]],
    loads: list[int],
    target_load: float,
    tolerance: float,
) -> tuple[int, int, int] | None:
    """Return (source shard, unit index, least loaded shard) or ``None``, trying the most loaded sources first."""
    dest_shard, *source_shards = sorted(range(len(loads)), key=loads.__getitem__)
    for source_shard in reversed(source_shards):
        load_gap = loads[source_shard] - loads[dest_shard]
        if load_gap <= tolerance * target_load:
            break
        ideal_bytes = (
            min(loads[source_shard] - target_load, target_load - loads[dest_shard])
            if loads[source_shard] > target_load
            else load_gap / 2
        )
        insertion_point = bisect_left(shard_units[source_shard], (max(ideal_bytes, 1),))
        for index in (insertion_point - 1, insertion_point):
            if (
                0 <= index < len(shard_units[source_shard])
                and 0 < shard_units[source_shard][index][0] < load_gap
            ):
                return source_shard, index, dest_shard
    return None


def balance_shards(
    docs: DataFrame,
    shards: int,
    map_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[SlotMap, DataFrame]:
    """Balance bytes across ``shards`` shards, save the next slot map version, and return it with a manifest.

    Starts from the latest map under ``map_path``, or a new map if none exists. The manifest has one row
    per input row: ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and a contiguous,
    zero-based ``position`` in the shard, ordered by slot and then id. A null text has size 1 and
    checksum 0. Rows with null or duplicate ids are assigned normally, each to a unique position.
    Empty input gives an empty manifest. A single text above the target shard size leaves its shard oversized.
    """
    spark = docs.sparkSession
    current_map = SlotMap.load(spark, map_path) or SlotMap.initial(
        shards, family_slots=max(16, 2 * shards)
    )
    records_df = store(
        docs.select(
            doc_id_column(id_col),
            record_size(text_col).alias("size"),
            F.crc32(text_as_bytes(text_col)).alias("text_crc32"),
            current_map.slot_of(id_col, text_col).alias("virtual_slot"),
        )
    )
    slot_totals = (
        records_df.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    )
    slot_map = current_map.rebalanced(
        {slot: size for slot, size, _ in slot_totals}, shards
    )
    slot_map.save(spark, map_path)

    shard_row_counts = [0] * shards
    for slot, _, row_count in slot_totals:
        shard_row_counts[slot_map.owners[slot]] += row_count
    first_rank = F.get(F.lit(list(accumulate(shard_row_counts, initial=1))), "shard")
    sharded_df = records_df.withColumn(
        "shard", slot_map.shard_of(F.col("virtual_slot"))
    )
    # The last sort key is only a tie-breaker that spreads heavily duplicated rows across tasks.
    sort_cols = ["shard", "virtual_slot", "doc_id", "text_crc32", "_row"]
    ranked_df = with_position(
        sharded_df.withColumn("_row", F.monotonically_increasing_id()),
        sort_cols,
        "_rank",
    )
    return slot_map, ranked_df.withColumn("position", F.col("_rank") - first_rank).drop(
        "_row", "_rank"
    )


def write_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_col: str = "shard",
) -> None:
    """Write the rows to a new Parquet directory partitioned by shard; ``shard_col`` is added or replaced.

    Multiple tasks can write each shard, so a shard may be of any size.
    """
    sharded_df = docs.withColumn(
        shard_col, slot_map.shard_of(slot_map.slot_of(id_col, text_col))
    )
    sharded_df.hint("rebalance", shard_col).write.partitionBy(shard_col).parquet(path)
