"""Repair conversations so that each is an optional system turn followed by pairs of user and assistant turns.

Edits are planned on compact turn symbols rather than on the text. To handle skew, turns are range-partitioned
and split into chunks (the ``stretch`` column), so a conversation can be arbitrarily large. When a conversation
spans several chunks, each chunk is first summarised as a small state transition table. Chaining these tables
determines the states at the chunk boundaries, after which each chunk's edits are generated independently.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmetrics.llm.arrays import rows_to_batches, each_row
from shelfmetrics.llm.edit_scripts import (
    EXPECTED_TURNS,
    END,
    FAULTS,
    ROLE_INITIALS,
    START,
    EditCosts,
    TransitionCache,
    meaning,
)
from shelfmetrics.llm.frames import Store, interim_tables, stored
from shelfmetrics.operators.joins import join_null_safe

_VALID_ROLE_PAIRS = ("su", "ua", "au")
_WHITE_SPACE = " \t\n\x0b\x0c\r"

# Range partitioning samples sort keys to the driver, so only a text prefix is used to order rows of the same turn.
_PREFIX_CHARS = 128

_PIECE_KEY_FIELDS = {"conv_id": pa.int64(), "stretch": pa.int64()}
_SUMMARY_SCHEMA = pa.schema(
    {
        **_PIECE_KEY_FIELDS,
        "last_symbol": pa.int64(),
        "ways": pa.list_(pa.list_(pa.int64())),
    }
)
_BOUNDARY_SCHEMA = pa.schema(
    {
        **_PIECE_KEY_FIELDS,
        **dict.fromkeys(["entry", "goal", "first_step", "symbol_before"], pa.int64()),
    }
)
_EDIT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["conv_id", "step", "row"], pa.int64()),
        **dict.fromkeys(["edit", "fault", "new_role"], pa.string()),
        "illegal": pa.bool_(),
        "cost": pa.int64(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}
)


def _encode_turn_symbols(turns: DataFrame, store: Store) -> DataFrame:
    """Return each ``row`` with its ``symbol`` and a ``position`` that increases within its conversation."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    features = turns.select(
        "conv_id",
        "turn",
        "role",
        substring("text", 1, _PREFIX_CHARS).alias("opening"),
        unhex(sha2("text", 256)).alias("digest"),
        "row",
        last_char.alias("last"),
    )
    sort_cols = features.columns[:-1]
    sorted_turns = (
        features.repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
        .drop("turn", "opening")
    )
    sorted_turns = store(
        sorted_turns.withColumn("position", monotonically_increasing_id())
    )
    dedup_keys = ["conv_id", "role", "digest"]
    occurrences = sorted_turns.groupBy(dedup_keys).agg(
        F.min("position").alias("first"), count("*").alias("copies")
    )
    fault_index = (
        when(col("last") == "", FAULTS.index("blank"))
        .when(col("position") > col("first"), FAULTS.index("duplicate"))
        .when(~col("last").isin(*".!?"), FAULTS.index("truncated"))
        .otherwise(FAULTS.index(None))
    )
    role_position = array_position(lit(list(ROLE_INITIALS)), substring("role", 1, 1))
    symbol = fault_index * len(ROLE_INITIALS) + pmod(
        role_position - 1, lit(len(ROLE_INITIALS))
    )
    joined = join_null_safe(
        sorted_turns, occurrences.where("copies > 1"), dedup_keys, "left"
    )
    return joined.select(
        "conv_id", "position", "row", symbol.cast("tinyint").alias("symbol")
    )


def _summarise_pieces(
    batches: Iterator[pa.RecordBatch], costs: EditCosts
) -> Iterator[pa.RecordBatch]:
    """Summarise each chunk's optimal paths as (entry state, goal state, cost, step count), sorted by edit script."""
    transitions = TransitionCache(costs)

    def iter_summaries() -> Iterator[tuple]:
        for conv_id, chunk_id, symbols in each_row(batches, 16):
            paths = sorted(
                transitions.across(symbols, *EXPECTED_TURNS).items(),
                key=lambda path: path[1][1],
            )
            yield conv_id, chunk_id, symbols[-1], [
                [*states, cost, len(script)] for states, (cost, script) in paths
            ]

    return rows_to_batches(iter_summaries(), _SUMMARY_SCHEMA)


def _find_cheapest_path(
    batches: Iterator[pa.RecordBatch], costs: EditCosts
) -> Iterator[pa.RecordBatch]:
    """Accumulate costs backwards through each conversation, then trace the first minimum-cost path from its start."""
    terminal_costs = {
        state: cost for (state, _), (cost, _) in TransitionCache(costs).ending.items()
    }

    def iter_boundaries() -> Iterator[tuple]:
        for conv_id, chunks in groupby(each_row(batches), itemgetter(0)):
            cost_to_go, choices = terminal_costs, []
            for _, chunk_id, last_symbol, paths in chunks:
                ranked = sorted(paths, key=lambda path: path[2] + cost_to_go[path[1]])
                best = {
                    entry: (goal, cost + cost_to_go[goal], num_steps)
                    for entry, goal, cost, num_steps in reversed(ranked)
                }
                cost_to_go = {entry: total for entry, (_, total, _) in best.items()}
                choices.append((chunk_id, last_symbol, best))
            entry, first_step, symbol_before = START, 0, None
            while choices:
                chunk_id, last_symbol, best = choices.pop()
                goal, _, num_steps = best[entry]
                yield conv_id, chunk_id, entry, (
                    goal if choices else END
                ), first_step, symbol_before
                entry, first_step, symbol_before = (
                    goal,
                    first_step + num_steps,
                    last_symbol,
                )

    return rows_to_batches(iter_boundaries(), _BOUNDARY_SCHEMA)


def _generate_edits(
    batches: Iterator[pa.RecordBatch], costs: EditCosts
) -> Iterator[pa.RecordBatch]:
    transitions = TransitionCache(costs)

    def iter_edits() -> Iterator[tuple]:
        for (
            conv_id,
            row_ids,
            symbols,
            state,
            goal,
            first_step,
            symbol_before,
        ) in each_row(batches, 16):
            turns = zip(row_ids, symbols, [symbol_before, *symbols], strict=False)
            for step, edit in enumerate(
                transitions.script(symbols, state, goal), first_step
            ):
                expected_role, next_state = EXPECTED_TURNS[state]
                row_id = None
                fault = None
                role_initial = expected_role[0]
                illegal = False
                if edit != "I":
                    row_id, symbol, prev_symbol = next(turns)
                    fault, role_initial = meaning(symbol)
                    illegal = (
                        prev_symbol is not None
                        and meaning(prev_symbol)[1] + role_initial
                        not in _VALID_ROLE_PAIRS
                    )
                yield conv_id, step, row_id, edit, fault, (
                    expected_role if edit in "IR" else None
                ), illegal, costs.of(edit, fault)
                if edit in "IR" or (edit == "K" and role_initial == expected_role[0]):
                    state = next_state

    return rows_to_batches(iter_edits(), _EDIT_SCHEMA)


def _compute_boundary_states(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the entry and goal states of each chunk, for conversations that span multiple chunks."""
    multi_chunk_convs = chunks.groupBy("conv_id").count().where("count > 1")
    chunk_symbols = join_null_safe(
        chunks.select(*_PIECE_KEY_FIELDS, "symbols"),
        multi_chunk_convs,
        ["conv_id"],
        "semi",
    )
    summaries = chunk_symbols.mapInArrow(
        partial(_summarise_pieces, costs=costs), from_arrow_schema(_SUMMARY_SCHEMA)
    )
    reversed_summaries = summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", desc("stretch")
    )
    return reversed_summaries.mapInArrow(
        partial(_find_cheapest_path, costs=costs), from_arrow_schema(_BOUNDARY_SCHEMA)
    )


@dataclass(frozen=True)
class RepairPlan:
    """The input ``turns``, each with a unique ``row`` id, and the ``edits`` that reference those ids."""

    turns: DataFrame
    edits: DataFrame

    def steps(self) -> DataFrame:
        """Return one row per edit with ``conv_id``, a zero-based ``step``, the one-letter ``edit`` code and ``cost``.

        Each row also has the resulting ``role`` and ``text``, the original ``turn`` and ``fault`` (null for
        insertions), and ``illegal``, which flags an invalid role transition from the previous turn.
        """
        joined = self.edits.where("edit != 'I'").join(self.turns.drop("conv_id"), "row")
        return joined.unionByName(
            self.edits.where("edit = 'I'"), allowMissingColumns=True
        ).selectExpr(
            *("conv_id", "step", "edit", "cost", "turn", "fault", "illegal"),
            "coalesce(new_role, role) AS role",
            "coalesce(text, '') AS text",
        )

    def conversations(self) -> DataFrame:
        """Return the repaired turns as ``conv_id``, ``step``, ``role`` and ``text``. Sort by ``step`` for turn order."""
        return (
            self.steps().where("edit != 'D'").select("conv_id", "step", "role", "text")
        )

    def findings(self) -> DataFrame:
        """Return the turn number ``gaps``, the count of each fault and the repair ``cost`` per ``conv_id``."""
        turn_stats = self.turns.groupBy("conv_id").agg(
            expr(
                "try_add(try_subtract(max(turn), min(turn)), 1 - count(DISTINCT turn)) AS gaps"
            ),
            count("turn").alias("numbered"),
        )
        edit_stats = self.edits.groupBy("conv_id").agg(
            *(
                count_if(col("fault") == fault).alias(fault)
                for fault in ("blank", "duplicate", "truncated")
            ),
            count_if("illegal").alias("illegal"),
            F.sum("cost").alias("cost"),
        )
        gaps = turn_stats.selectExpr("conv_id", "if(numbered = 0, 0, gaps) AS gaps")
        return join_null_safe(gaps, edit_stats, ["conv_id"])


def plan_repair(
    turns: DataFrame, costs: EditCosts = EditCosts(), turns_per_stretch: int = 16_384
) -> RepairPlan:
    """Plan the minimum-cost repair of each conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A turn is assigned the first matching fault: *blank* (only ASCII whitespace), *duplicate* (same role and text
    as an earlier turn) or *truncated* (does not end in ``.``, ``!`` or ``?``). Blank and duplicate turns are
    deleted. Any other turn can be kept, deleted or relabelled as user or assistant, and an empty user or assistant
    turn can be inserted anywhere. Roles are compared by their first letter. Cost ties are broken by choosing the
    lexicographically smallest sequence of edit codes.

    A null role or text is treated as empty, null ids form one conversation, and null turn numbers sort first. Rows
    with the same turn number are separate turns, ordered by role, text prefix and then text hash, so a repeated row
    is a duplicate. Texts are compared in full regardless of length. ``gaps`` is null if it overflows 64 bits.
    Other columns are ignored, and empty input produces no edits.
    """
    indexed_turns = stored(
        turns.select(
            *(col(name).cast("long") for name in ("conv_id", "turn")),
            *(
                coalesce(col(name).cast("string"), lit("")).alias(name)
                for name in ("role", "text")
            ),
        ).withColumn("row", monotonically_increasing_id())
    )
    with interim_tables(turns.sparkSession) as store:
        chunks = store(
            _encode_turn_symbols(indexed_turns, store)
            .groupBy(
                "conv_id", expr(f"position DIV {turns_per_stretch}").alias("stretch")
            )
            .agg(
                sort_array(collect_list(struct("position", "row", "symbol"))).alias(
                    "turns"
                )
            )
            .selectExpr(
                *_PIECE_KEY_FIELDS, "turns.row AS rows", "turns.symbol AS symbols"
            )
        )
        with_boundaries = join_null_safe(
            chunks,
            store(_compute_boundary_states(chunks, costs)),
            list(_PIECE_KEY_FIELDS),
            "left",
        )
        with_defaults = with_boundaries.fillna(
            {"entry": START, "goal": END, "first_step": 0}
        )
        edit_inputs = with_defaults.select(
            "conv_id",
            "rows",
            "symbols",
            *_BOUNDARY_SCHEMA.names[len(_PIECE_KEY_FIELDS) :],
        )
        return RepairPlan(
            indexed_turns,
            stored(
                edit_inputs.mapInArrow(
                    partial(_generate_edits, costs=costs),
                    from_arrow_schema(_EDIT_SCHEMA),
                )
            ),
        )


def _hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_audits() -> Iterator[tuple]:
        for conv_id, steps in groupby(each_row(batches), itemgetter(0)):
            edit_codes = bytearray()
            digest = hashlib.sha256()
            separator = ""
            for _, edit, role, text in steps:
                edit_codes.append(ord(edit))
                if edit != "D":
                    digest.update(f"{separator}{role}:{text}".encode())
                    separator = "\n"
            yield conv_id, edit_codes.decode(), digest.hexdigest()

    return rows_to_batches(iter_audits(), _AUDIT_SCHEMA)


def audit_repair(plan: RepairPlan) -> DataFrame:
    """Return ``findings`` plus the concatenated edit codes (``audit``) and the SHA-256 of the ``role:text`` lines.

    The digest must be computed sequentially, so all turns of a conversation are streamed through a single task.
    """
    sorted_steps = (
        plan.steps().repartition("conv_id").sortWithinPartitions("conv_id", "step")
    )
    audits = sorted_steps.select("conv_id", "edit", "role", "text").mapInArrow(
        _hash_conversations, from_arrow_schema(_AUDIT_SCHEMA)
    )
    return join_null_safe(plan.findings(), stored(audits), ["conv_id"])
