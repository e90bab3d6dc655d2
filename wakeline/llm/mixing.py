"""Mix sources to target weights using proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source's documents are shuffled, concatenated and split into fixed-size blocks. The mix is a sequence of slots that
hold one block each. Block j (zero-based) of a source with weight w is released at slot floor(j / w) and is due before
slot ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. No deadline is ever
missed, so after any t slots, each source's block count differs from w * t by less than one.

Weights are rational, so the schedule's period is their common denominator. One period is precomputed, and each block's
slot is derived from it arithmetically, without a global sort. Sources of equal weight share release times and
deadlines, so they are scheduled round-robin. Grouping them as the members of one *lane* therefore leaves the schedule
unchanged, and a period of p slots has fewer than sqrt(2 * p) distinct weights regardless of the number of sources.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.decisions import join_decisions
from wakeline.operators.joins import join_null_safe
from wakeline.operators.ordered import OrderedGroups, running_count
from wakeline.session import get_shuffle_parallelism
from wakeline.storage import materialize

# Maximum period for broadcasting the schedule, and for explicit weights. The period of derived weights is unbounded.
MAX_PERIOD = 1_000_000
# Number of consecutive slots of a period that are scheduled as one chunk.
STRETCH_SLOTS = 50_000

Weight = int | float | Fraction

_LANE_MEMBER_KEYS = ["lane", "member"]


@dataclass(frozen=True)
class Mixture:
    """Relative weights by source. Unlisted sources, including null, are pooled as one source with weight ``others``."""

    weights: Mapping[str, Weight]
    others: Weight = 0

    @staticmethod
    def tempered(
        documents: DataFrame, exponent: float = 0.5, size: Column | None = None
    ) -> DerivedMixture:
        """Derive weights that downsample large sources and never require repeating a document.

        A source no larger than the mean is weighted by its size and included in full. A source r times the mean size
        gets a weight of ``r ** exponent`` times the mean. Every source, including null, gets its own weight.
        """
        sizes = materialize(
            _compute_document_sizes(documents, size)
            .groupBy("source")
            .agg(F.sum("size").alias("size"))
        )
        total, count = sizes.agg(F.sum("size"), F.count("*")).first()
        source_size = F.col("size")
        mean = total / count if count else 1
        target_size = F.when(
            source_size > mean,
            F.least(source_size, F.round(mean * (source_size / mean) ** exponent)),
        ).otherwise(source_size)
        return DerivedMixture(
            sizes.select(
                "source",
                F.greatest(target_size.cast("bigint"), F.lit(1)).alias("amount"),
            )
        )

    @property
    def sources(self) -> list[str]:
        return sorted(self.weights)

    def quotas(self) -> list[int]:
        """Return the slots per period for each of ``sources``, followed by the quota for unlisted sources."""
        weights = [
            Fraction(str(weight))
            for weight in (*map(self.weights.get, self.sources), self.others)
        ]
        if min(weights) < 0 or not (total := sum(weights)):
            raise ValueError("weights must not be negative, and one must be positive")
        period = math.lcm(*[(weight / total).denominator for weight in weights])
        if period > MAX_PERIOD:
            raise ValueError(
                f"these weights repeat only after {period} slots; round them to fewer digits"
            )
        return [int(period * weight / total) for weight in weights]

    def lanes(self, rows: DataFrame, block_size: int) -> _LaneAssignment:
        """Assign one lane to each of ``sources`` and one shared lane to all unlisted sources."""
        spark = rows.sparkSession
        quotas = self.quotas()
        member = F.lit(0).alias("member")
        lookup = pa.table(
            {
                "source": pa.array(self.sources, pa.string()),
                "lane": range(len(self.sources)),
            }
        )
        rows = rows.join(
            F.broadcast(spark.createDataFrame(lookup, "source string, lane bigint")),
            "source",
            "left",
        )
        lane_members = spark.range(len(quotas)).select(
            F.col("id").alias("lane"), member
        )
        return _LaneAssignment(
            quotas,
            [1] * len(quotas),
            lane_members,
            rows.fillna({"lane": len(self.sources)}).select("*", member),
        )


@dataclass(frozen=True)
class DerivedMixture:
    """A mixture defined by an arbitrarily large table of the target ``amount`` for each ``source``.

    A partial block still occupies a slot, so a source's weight is its amount in blocks, rounded up. All amounts are
    then due within the first period, before any source can be exhausted.
    """

    amounts: DataFrame

    def lanes(self, rows: DataFrame, block_size: int) -> _LaneAssignment:
        """Assign one lane per distinct weight, in ascending order, with members sorted by source name."""
        sources = self.amounts.selectExpr(
            "source", f"(amount + {block_size - 1}) div {block_size} AS quota"
        )
        quotas, members = zip(
            *sorted(sources.groupBy("quota").count().collect()) or [(1, 1)]
        )
        lane_ids = rows.sparkSession.createDataFrame(
            pa.table({"quota": quotas, "lane": range(len(quotas))})
        )
        ranked = (
            OrderedGroups.of(sources, ["quota"], ["source"])
            .scan(rank=running_count())
            .rows
        )
        lane_members = ranked.join(F.broadcast(lane_ids), "quota").selectExpr(
            "source", "lane", "rank - 1 AS member"
        )
        lane_members = materialize(lane_members)
        return _LaneAssignment(
            quotas,
            members,
            lane_members.drop("source"),
            join_null_safe(rows, lane_members, ["source"], "inner"),
        )


@dataclass(frozen=True)
class _LaneAssignment:
    quotas: Sequence[int]
    """Slots per period for each member, indexed by lane."""
    members: Sequence[int]
    """Number of members in each lane."""
    seats: DataFrame
    """All (``lane``, ``member``) pairs."""
    rows: DataFrame
    """The documents with their assigned ``lane`` and ``member``."""


def schedule_blocks(
    documents: DataFrame,
    mixture: Mixture | DerivedMixture,
    block_size: int = 8192,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign documents to blocks and slots, returning one row for each block that a document overlaps.

    ``documents`` must have ``doc_id`` and ``source``. ``size`` gives each document's size, such as its token count, or
    1 to mix by document count. It defaults to the character length of ``text`` plus one for an EOS marker. Sizes that
    are null or below 1 are treated as 1.

    The result has ``doc_id`` and ``source``, the segment's ``start`` in its document and its ``length``, the source's
    ``weight``, the ``block`` with its ``release``, ``deadline`` and ``slot``, the segment's ``offset`` in the block,
    and ``in_mix``. The mix ends at the first slot whose source is exhausted, since the weights cannot be maintained
    beyond it. Later blocks are still returned, with the slots they would have been assigned.

    Zero-weight sources produce no rows, and an empty source with a positive weight ends the mix at its first slot. Ties
    are broken by source name or, with derived weights, by lowest weight and then name. Documents are deduplicated by
    id, keeping the greatest (source, size) pair, and rows with a null id are dropped. Other columns are ignored. The
    result is independent of the input partitioning.
    """
    spark = documents.sparkSession
    lanes = mixture.lanes(_compute_document_sizes(documents, size), block_size)
    rows = materialize(lanes.rows)
    period = math.sumprod(lanes.quotas, lanes.members)
    lane_quotas = pa.table(
        {
            "lane": range(len(lanes.quotas)),
            "quota": lanes.quotas,
            "members": lanes.members,
        }
    )
    period_schedule = materialize(
        _build_period_schedule(spark, lanes.quotas, lanes.members)
    )

    def assign_slots(blocks: DataFrame) -> DataFrame:
        return (
            blocks.join(
                F.broadcast(spark.createDataFrame(lane_quotas).filter("quota > 0")),
                "lane",
            )
            .withColumn("turn", F.expr("try_mod(block, quota) * members + member"))
            .join(
                period_schedule.hint("broadcast" if period <= MAX_PERIOD else "merge"),
                ["lane", "turn"],
            )
            .withColumn("slot", F.expr(f"block div quota * {period} + first_slot"))
        )

    totals = lanes.seats.join(
        rows.groupBy(*_LANE_MEMBER_KEYS).agg(F.sum("size").alias("size")),
        _LANE_MEMBER_KEYS,
        "left",
    )
    missing_blocks = totals.withColumn(
        "block", F.expr(f"(coalesce(size, 0) + {block_size - 1}) div {block_size}")
    )
    end_slot = assign_slots(missing_blocks).agg(F.min("slot")).first()[0] or 0
    # Use a decimal literal for the period, because block * period overflows 64 bits on a large corpus.
    return assign_slots(
        _split_into_blocks(_add_source_positions(rows, seed), block_size)
    ).select(
        "doc_id",
        "source",
        "start",
        "length",
        (F.col("quota") / period).alias("weight"),
        "block",
        F.expr(f"block * {period}BD div quota").alias("release"),
        F.expr(f"((block + 1) * {period}BD + quota - 1) div quota").alias("deadline"),
        "slot",
        "offset",
        (F.col("slot") < end_slot).alias("in_mix"),
    )


def mix_documents(
    documents: DataFrame,
    mixture: Mixture | DerivedMixture,
    block_size: int = 8192,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the documents that start within the mix, in schedule order, untruncated and with all their columns."""
    segments = schedule_blocks(documents, mixture, block_size, size, seed)
    positions = materialize(
        segments.filter("in_mix AND start = 0").select("doc_id", "slot", "offset")
    )
    # Slots hold equal amounts of data, so equal slot ranges give balanced partitions without a sampling pass.
    num_partitions = get_shuffle_parallelism(documents.sparkSession)
    num_slots = (positions.agg(F.max("slot")).first()[0] or 0) + 1
    mixed = join_decisions(documents, positions).repartitionById(
        num_partitions, F.expr(f"int(slot * {num_partitions} div {num_slots})")
    )
    return mixed.sortWithinPartitions("slot", "offset").select("document.*")


def earliest_deadline_first(
    quotas: Sequence[int],
    members: Sequence[int] = (),
    slots: range | None = None,
    scheduled_counts: Sequence[int] = (),
) -> list[list[int]]:
    """Schedule ``slots`` by earliest deadline first and return the slots assigned to each lane.

    ``scheduled_counts`` is the number of blocks already scheduled for each lane before ``slots``. By default, each lane
    has one member and ``slots`` covers one full period.
    """
    members, scheduled_counts = members or [1] * len(quotas), list(
        scheduled_counts or [0] * len(quotas)
    )
    period = math.sumprod(quotas, members)
    slots = range(period) if slots is None else slots
    slots_by_lane: list[list[int]] = [[] for _ in quotas]
    releases = defaultdict(list)
    ready_queue: list[tuple[int, int]] = []

    def enqueue_next_block(lane: int, earliest_slot: int) -> None:
        release, deadline = _get_scheduling_window(
            scheduled_counts[lane] // members[lane], quotas[lane], period
        )
        releases[max(earliest_slot, release)].append((deadline, lane))

    for lane, quota in enumerate(quotas):
        if quota:
            enqueue_next_block(lane, slots.start)
    for slot in slots:
        for block in releases.pop(slot, ()):
            heapq.heappush(ready_queue, block)
        _, lane = heapq.heappop(ready_queue)
        slots_by_lane[lane].append(slot)
        scheduled_counts[lane] += 1
        enqueue_next_block(lane, slot + 1)
    return slots_by_lane


def _get_scheduling_window(block: int, quota: int, period: int) -> tuple[int, int]:
    """Return a block's release slot and deadline."""
    return block * period // quota, -(-(block + 1) * period // quota)


def _build_period_schedule(
    spark: SparkSession, quotas: Sequence[int], members: Sequence[int]
) -> DataFrame:
    """Compute the ``first_slot`` of each (``lane``, ``turn``) in one period, scheduling chunks of slots in parallel.

    The backlog (the number of released blocks still pending after a slot) does not depend on which blocks were chosen.
    A first pass finds its minima. These determine exactly which blocks are pending at the start of each chunk, so no
    chunk depends on the preceding schedule.
    """
    period = math.sumprod(quotas, members)
    chunk_size = max(STRETCH_SLOTS, len(quotas))
    num_chunks = -(-period // chunk_size)
    num_tasks = min(num_chunks, get_shuffle_parallelism(spark))

    def get_chunk_slots(chunk: int) -> range:
        return range(chunk * chunk_size, min((chunk + 1) * chunk_size, period))

    def find_min_backlogs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk_id for batch in batches for chunk_id in batch["id"].to_pylist()
        ):
            records = [
                (chunk + 1, *entry)
                for entry in _compute_min_backlogs(
                    quotas, members, get_chunk_slots(chunk)
                )
            ]
            yield pa.record_batch(
                list(zip(*records)), ["id", "lane", "block", "backlog"]
            )

    def schedule_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, min_backlogs in (
            row for batch in batches for row in zip(batch["id"], batch["lows"])
        ):
            scheduled_counts = _count_scheduled_blocks(
                quotas, members, min_backlogs.as_py() or ()
            )
            slots_by_lane = earliest_deadline_first(
                quotas, members, get_chunk_slots(chunk.as_py()), scheduled_counts
            )
            records = [
                (lane, *turn)
                for lane, slots in enumerate(slots_by_lane)
                for turn in enumerate(slots, scheduled_counts[lane])
            ]
            yield pa.record_batch(list(zip(*records)), ["lane", "turn", "first_slot"])

    chunks = spark.range(num_chunks, numPartitions=num_tasks)
    min_backlogs = (
        chunks.mapInArrow(
            find_min_backlogs, "id bigint, lane bigint, block bigint, backlog bigint"
        )
        .withColumn(
            "backlog",
            F.min("backlog").over(Window.partitionBy("lane", "block").orderBy("id")),
        )
        .groupBy("id")
        .agg(F.collect_list(F.array("lane", "block", "backlog")).alias("lows"))
    )
    initial_states = chunks.join(
        min_backlogs.hint("merge"), "id", "left"
    ).repartitionById(num_tasks, F.expr(f"int(id % {num_tasks})"))
    return initial_states.mapInArrow(
        schedule_chunks, "lane bigint, turn bigint, first_slot bigint"
    )


def _compute_min_backlogs(
    quotas: Sequence[int], members: Sequence[int], slots: range
) -> Iterator[tuple[int, int, int]]:
    """Yield (lane, latest block, minimum backlog) for each lane with a positive quota.

    The latest block is the last one released by the end of ``slots``. The minimum is taken over the part of ``slots``
    from that block's release onward.
    """
    period = math.sumprod(quotas, members)
    released = [
        range(-(-slots.start * quota // period), -(-slots.stop * quota // period))
        for quota in quotas
    ]
    backlog_deltas = [-1] * len(slots)
    backlog_deltas[0] += (
        math.sumprod([blocks.start for blocks in released], members) - slots.start
    )
    for quota, num_members, blocks in zip(quotas, members, released):
        for block in blocks:
            backlog_deltas[block * period // quota - slots.start] += num_members
    suffix_minima = list(accumulate(reversed(list(accumulate(backlog_deltas))), min))[
        ::-1
    ]
    for lane, (quota, blocks) in enumerate(zip(quotas, released)):
        if quota:
            latest_block = blocks.stop - 1
            yield lane, latest_block, suffix_minima[
                max(latest_block * period // quota - slots.start, 0)
            ]


def _count_scheduled_blocks(
    quotas: Sequence[int], members: Sequence[int], min_backlogs: Iterable[Sequence[int]]
) -> list[int]:
    """Count the blocks already scheduled per lane, given its latest block and the minimum backlog since its release.

    Older blocks are past their deadline, so they have been scheduled. Of the latest blocks released by a given slot,
    the number still pending cannot exceed the minimum backlog since that slot, and those already scheduled are the ones
    with the earliest deadlines.
    """
    period = math.sumprod(quotas, members)
    scheduled_counts = [0] * len(quotas)
    num_pending = 0
    latest_blocks = sorted(
        (*_get_scheduling_window(block, quotas[lane], period), lane, block, min_backlog)
        for lane, block, min_backlog in min_backlogs
    )
    ready_queue: list[tuple[int, int, int]] = []
    for _, deadline, lane, block, min_backlog in latest_blocks:
        scheduled_counts[lane] = block * members[lane]
        num_pending += members[lane]
        heapq.heappush(ready_queue, (deadline, lane, members[lane]))
        while num_pending > min_backlog:
            next_deadline, next_lane, num_remaining = heapq.heappop(ready_queue)
            num_scheduled = min(num_remaining, num_pending - min_backlog)
            scheduled_counts[next_lane] += num_scheduled
            num_pending -= num_scheduled
            if num_scheduled < num_remaining:
                heapq.heappush(
                    ready_queue,
                    (next_deadline, next_lane, num_remaining - num_scheduled),
                )
    return scheduled_counts


def _compute_document_sizes(documents: DataFrame, size: Column | None) -> DataFrame:
    size = F.greatest(
        (F.length("text") + 1 if size is None else size).cast("bigint"), F.lit(1)
    )
    metadata = F.struct(
        F.col("source").cast("string").alias("source"), size.alias("size")
    )
    rows = documents.select("doc_id", metadata.alias("facts")).filter(
        F.isnotnull("doc_id")
    )
    return (
        rows.groupBy("doc_id")
        .agg(F.max("facts").alias("facts"))
        .select("doc_id", "facts.*")
    )


def _add_source_positions(rows: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``position`` within its source, with documents ordered by a seeded hash.

    A single running sum per source would put a large source in one task. Instead, the sum runs within evenly filled
    hash ranges, and a second running sum over the range totals gives each range's starting offset.
    """
    range_bits = min(get_shuffle_parallelism(rows.sparkSession).bit_length(), 16)
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    rows = rows.withColumn("range", F.shiftright("draw", 64 - range_bits))
    range_totals = rows.groupBy(*_LANE_MEMBER_KEYS, "range").agg(
        F.sum("size").alias("size")
    )

    def sum_preceding_sizes(partition_cols: list[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("size").over(window), F.lit(0))

    range_offsets = range_totals.select(
        *_LANE_MEMBER_KEYS,
        "range",
        sum_preceding_sizes(_LANE_MEMBER_KEYS, "range").alias("origin"),
    )
    position = F.col("origin") + sum_preceding_sizes(
        [*_LANE_MEMBER_KEYS, "range"], "draw", "doc_id"
    )
    return rows.join(range_offsets, [*_LANE_MEMBER_KEYS, "range"]).withColumn(
        "position", position
    )


def _split_into_blocks(rows: DataFrame, block_size: int) -> DataFrame:
    blocks = F.expr(
        f"sequence(position div {block_size}, (position + size - 1) div {block_size})"
    )
    block_start = F.col("block") * block_size
    start = F.greatest("position", block_start)
    end = F.least(F.expr("position + size"), block_start + block_size)
    return rows.withColumn("block", F.explode(blocks)).withColumns(
        {
            "start": start - F.col("position"),
            "length": end - start,
            "offset": start - block_start,
        }
    )
