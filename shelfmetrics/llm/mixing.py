"""Mix overlapping sources to target weights while minimising document repetition.

Documents are grouped by pattern, the set of sources they belong to. A minimum-cost flow assigns each
pattern's tokens to the source quotas, with a per-token cost that increases with every epoch over the
pattern. Each pattern's documents are then shuffled with a seed and selected in order until its flow is covered.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    explode,
    flatten,
    greatest,
    lit,
    regexp_count,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfmetrics.llm.frames import collect_bounded, assign_queue_positions, unpacked
from shelfmetrics.operators.joins import broadcast_if_small, join_null_safe
from shelfmetrics.session import create_local_df

Source = str | None
Pattern = tuple[Source, ...]

# The per-token cost increases by one this many times per epoch, so a pattern's total cost grows quadratically.
COST_STEPS_PER_EPOCH = 8


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def _source_sort_key(source: Source) -> tuple:
    return source is None, source or ""


def allocate_capped_shares(
    budget: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate a budget by weight, redistributing any excess over a source's cap to the other sources."""
    shares = dict.fromkeys(caps, 0.0)
    weighted_sources = [source for source in caps if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(weighted_sources, key=lambda s: caps[s] / weights[s]):
        shares[source] = float(
            min(
                caps[source],
                budget * weights[source] / max(remaining_weight, weights[source]),
            )
        )
        budget -= shares[source]
        remaining_weight -= weights[source]
    return shares


class _FlowNetwork:
    """The current flow from patterns to sources, with a breadth-first search for augmenting paths."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.wanted = dict(quotas)
        self.inflow: dict[Source, Counter[Pattern]] = {
            source: Counter() for source in quotas
        }
        self._blocked: set[Source] = set()

    def augment(self, pattern: Pattern, supply: int) -> int:
        """Send up to ``supply`` tokens to an unfilled quota, rerouting other patterns if needed. Return the amount sent."""
        predecessors = {
            source: (pattern, source)
            for source in pattern
            if source not in self._blocked
        }
        frontier = deque(predecessors)
        while frontier:
            source = frontier.popleft()
            if self.wanted[source]:
                return self._send(source, predecessors, supply)
            for inflow_pattern, amount in self.inflow[source].items():
                for neighbour in inflow_pattern if amount else ():
                    if neighbour not in predecessors and neighbour not in self._blocked:
                        predecessors[neighbour] = inflow_pattern, source
                        frontier.append(neighbour)
        # No unfilled quota is reachable from these sources, and later augmentations cannot change that.
        self._blocked.update(predecessors)
        return 0

    def _send(
        self,
        target: Source,
        predecessors: Mapping[Source, tuple[Pattern, Source]],
        supply: int,
    ) -> int:
        path, source = [], target
        while predecessors[source][1] != source:
            path.append((*predecessors[source], source))
            source = predecessors[source][1]
        amount = min(
            supply,
            self.wanted[target],
            *(self.inflow[origin][pattern] for pattern, origin, _ in path),
        )
        self.inflow[source][predecessors[source][0]] += amount
        for pattern, origin, destination in path:
            self.inflow[origin][pattern] -= amount
            self.inflow[destination][pattern] += amount
        self.wanted[target] -= amount
        return amount


def solve_min_cost_flow(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, Counter[Pattern]]:
    """Return the tokens each source takes from each pattern, as a maximum flow with minimum repetition cost.

    Uses the successive shortest path algorithm. Only the arcs into the patterns have a cost, so the
    shortest path always starts with the cheapest arc from which an unfilled quota is still reachable.
    """
    network = _FlowNetwork(quotas)
    used_tokens = Counter()
    for cost in range(1, max_epochs * COST_STEPS_PER_EPOCH + 1):
        for pattern, size in pattern_sizes.items():
            while supply := size * cost // COST_STEPS_PER_EPOCH - used_tokens[pattern]:
                if not (sent := network.augment(pattern, supply)):
                    break
                used_tokens[pattern] += sent
    return {source: +inflow for source, inflow in network.inflow.items()}


@dataclass(frozen=True)
class MixResult:
    """The result of ``build_mix``.

    Attributes:
        decisions: Every input row with its ``size``, its number of ``copies`` in the mix, the tokens ``taken``,
            and ``credited``, the source that each copy is attributed to.
        quotas: One row per ``source`` with its ``source_size``, its ``target`` and the tokens ``routed`` to it.
    """

    decisions: DataFrame
    quotas: DataFrame
    _chosen: DataFrame

    def rows(self) -> DataFrame:
        """Return the mixed corpus, with each input row repeated unchanged once per copy."""
        return unpacked(self._chosen.select("row", explode("credited")))


def build_mix(
    documents: DataFrame,
    sources: Column,
    size: Column,
    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    ),
    epochs: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> MixResult:
    """Sample whole documents, repeating some, so that each source gets its target share of the tokens.

    ``sources`` is the array of sources that a row belongs to, and ``size`` is its token count. The token budget
    is ``epochs`` times the total size of all rows. It is allocated by ``weights``, either a mapping or a function of
    the sources, sorted by name with null last. Each target is capped at ``max_epochs`` times its source's size, and
    no row is selected more than ``max_epochs`` times. A source's selected tokens differ from its routed tokens by at
    most one document per pattern it uses. Routed tokens fall short of the target only when the quotas of
    overlapping sources cannot all be met.

    Null is a valid source, and a null or empty array maps to it. A source without a weight gets no tokens.
    A null or negative size counts as 0. Rows are ordered by a seeded hash of ``doc_id`` and size, and rows with a
    null or duplicate id are counted separately. Among rows with the same id, size and sources, the number selected
    is deterministic, but which ones are selected depends on input order. Input columns that share a name with an
    added column are overwritten in ``decisions`` only. Empty input gives empty results. The flow is solved on the
    driver, so more than ``max_patterns`` patterns raise an error.
    """
    spark = documents.sparkSession
    source_names = sources.cast("array<string>")
    pattern_col = when(
        F.size(source_names) > 0, array_sort(array_distinct(source_names))
    ).otherwise(array(lit(None)))
    sized_df = documents.select(
        struct("*").alias("row"),
        "doc_id",
        pattern_col.alias("queue"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    queued_df, totals_df = assign_queue_positions(
        sized_df.withColumn("ticket", xxhash64(lit(seed), "doc_id", "size")), ["doc_id"]
    )

    total_rows = collect_bounded(totals_df, max_patterns, "combinations of sources")
    pattern_sizes = {
        tuple(queue): total
        for queue, total in sorted(
            total_rows, key=lambda row: list(map(_source_sort_key, row.queue))
        )
    }
    source_sizes = dict.fromkeys(
        sorted(
            {source for pattern in pattern_sizes for source in pattern},
            key=_source_sort_key,
        ),
        0,
    )
    for pattern, total in pattern_sizes.items():
        for source in pattern:
            source_sizes[source] += total
    targets = allocate_capped_shares(
        epochs * sum(pattern_sizes.values()),
        weights(list(source_sizes)) if callable(weights) else weights,
        {source: max_epochs * total for source, total in source_sizes.items()},
    )
    flows = solve_min_cost_flow(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_epochs,
    )

    intervals_df = create_local_df(
        spark,
        _flow_intervals(pattern_sizes, flows),
        "queue array<string>, total long, stretches array<struct<source: string, until: long>>",
    )
    joined_df = join_null_safe(
        queued_df,
        broadcast_if_small(intervals_df, sum(map(len, pattern_sizes))),
        ["queue"],
    )
    credited_df = joined_df.select(
        "row", "size", _credited_sources(max_epochs).alias("credited")
    )
    copies = F.size("credited")
    decision_cols = {
        "size": col("size"),
        "copies": copies,
        "taken": copies * col("size"),
        "credited": col("credited"),
    }
    quotas = [
        (source, source_sizes[source], targets[source], flows[source].total())
        for source in source_sizes
    ]
    quotas = create_local_df(
        spark, quotas, "source string, source_size long, target double, routed long"
    )
    return MixResult(unpacked(credited_df, **decision_cols), quotas, credited_df)


def _flow_intervals(
    pattern_sizes: Mapping[Pattern, int], flows: Mapping[Source, Counter[Pattern]]
) -> list[tuple]:
    """Return each pattern with its size and the cumulative end offset of each source's flow across epochs."""
    intervals = defaultdict(list)
    end_offsets = Counter()
    for source, inflow in flows.items():
        end_offsets.update(inflow)
        for pattern in inflow:
            intervals[pattern].append({"source": source, "until": end_offsets[pattern]})
    return [
        (list(pattern), size, intervals[pattern])
        for pattern, size in pattern_sizes.items()
    ]


def _credited_sources(max_epochs: int) -> Column:
    """Return, for each epoch, the source whose interval contains the document's midpoint, if any."""

    def source_for_epoch(epoch: Column) -> Column:
        doubled_midpoint = 2 * (epoch * col("total") + col("position")) + col("size")
        return F.slice(
            F.filter(
                "stretches", lambda interval: doubled_midpoint < 2 * interval["until"]
            )["source"],
            1,
            1,
        )

    return flatten(transform(sequence(lit(0), lit(max_epochs - 1)), source_for_epoch))
