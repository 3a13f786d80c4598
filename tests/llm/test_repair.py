"""Tests that repairs have minimum cost, with ties broken alphabetically, for any chunking. All turns are synthetic."""

import itertools
import random
import re

import pytest

from shelfmetrics.llm import edit_scripts
from shelfmetrics.llm.edit_scripts import EditCosts, TransitionCache, meaning
from shelfmetrics.llm.repair import audit_repair, plan_repair
from tests.llm.support import reference_repairs, reference_edit_script, sample_rows
from tests.support.results import rows

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_repair(symbols: tuple[int, ...]) -> tuple[int, str]:
    insertions = [
        (3 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for defect, role_initial in map(meaning, symbols):
        penalty = 3 * (defect == "truncated")
        keep_options = [
            (penalty, "K", role_initial),
            (3 + penalty, "R", "u"),
            (3 + penalty, "R", "a"),
        ]
        choices += [
            [(4, "D", ""), *([] if defect in ("blank", "duplicate") else keep_options)],
            insertions,
        ]
    candidates = (zip(*edits, strict=True) for edits in itertools.product(*choices))
    is_well_formed = re.compile("(s?(ua)+)?").fullmatch
    return min(
        (sum(cost), "".join(edits))
        for cost, edits, roles in candidates
        if is_well_formed("".join(roles))
    )


def test_short_edit_scripts_match_brute_force():
    transitions = TransitionCache(EditCosts())
    rng = random.Random(0)
    sequences = [
        symbols
        for length in range(3)
        for symbols in itertools.product(range(9), repeat=length)
    ]
    for symbols in sequences + [tuple(rng.choices(range(9), k=3)) for _ in range(12)]:
        cost, script = brute_force_repair(symbols)
        assert transitions.script(list(symbols)) == script
        assert reference_edit_script(list(map(meaning, symbols)))[:2] == (cost, script)


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(rerole=9, delete=2, insert=1, truncated=0),
        EditCosts(1, 1, 1, 1),
    ],
)
def test_repeated_symbol_runs_match_turn_by_turn_reference(costs):
    transitions = TransitionCache(costs)
    rng = random.Random(1)
    for _ in range(150):
        symbols = [
            symbol
            for symbol in rng.choices(range(16), k=5)
            for _ in range(rng.choice([1, 2, 3, 8, 21]))
        ]
        assert (
            transitions.script(symbols)
            == reference_edit_script(list(map(meaning, symbols)), costs)[1]
        )


def test_run_computes_one_product_per_set_bit_of_length(monkeypatch):
    transitions = TransitionCache(EditCosts())
    calls = []
    original_product = edit_scripts.product
    assert transitions.script([1] * 10_000) == "KR" * 5000
    monkeypatch.setattr(
        edit_scripts,
        "product",
        lambda *factors: calls.append(1) or original_product(*factors),
    )
    transitions.across([1] * 9999, edit_scripts.START)
    assert len(calls) == (9999).bit_count()


def test_repair_matches_hand_computed_example(table):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello!"),
        (1, 4, "assistant", "It is late"),
        (1, 5, "assistant", "Hello!"),
        (1, 6, "user", " \t"),
        (1, 7, "user", "Why? "),
    ]
    plan = plan_repair(table(turns, SCHEMA))
    assert rows(plan.findings()) == [(1, 2, 1, 1, 1, 4, 17)]
    assert "".join(edit for _, edit in rows(plan.steps(), "step", "edit")) == "KRKDDKI"
    assert rows(plan.conversations(), "step", "role", "text") == [
        (0, "system", "Be brief."),
        (1, "user", "Hello!"),
        (2, "assistant", "It is late"),
        (5, "user", "Why? "),
        (6, "assistant", ""),
    ]


@pytest.mark.parametrize("turns_per_stretch", [1, 7, 16_384])
def test_malformed_and_long_conversations_match_reference_for_any_chunk_size(
    table, configure, turns_per_stretch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = [None, "", " \x0b\n", "\xa0", "Yes.", "No", "é? \r"]
    texts += [f"Line {n}{suffix}" for n in range(400) for suffix in ".,"]
    turns = [
        (
            rng.choice([0, rng.randrange(150), None]),
            rng.choice([None, *range(-3, 60)]),
            role,
            text,
        )
        for role, text in zip(
            rng.choices(roles, k=2000), rng.choices(texts, k=2000), strict=True
        )
    ]
    turns += [(200, n, "user", f"Again {n}.") for n in range(301)] + [
        (201, None, "user", "The same.")
    ] * 500
    turns += [
        (202, n, "user", "long " * 400_000 + suffix) for n, suffix in enumerate(".!.")
    ] + [(203, 0, *[None] * 2)]
    df = table(turns, SCHEMA, "row position digest last first step edit cost")
    assert set(
        rows(audit_repair(plan_repair(df, turns_per_stretch=turns_per_stretch)))
    ) == reference_repairs(turns)


def test_handles_empty_input_and_extreme_turn_numbers(table):
    assert audit_repair(plan_repair(table([], SCHEMA))).isEmpty()
    turns = [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    assert rows(plan_repair(table(turns, SCHEMA)).findings()) == [
        (1, None, 0, 0, 0, 0, 0)
    ]


def test_sample_conversations_match_reference(spark, sample):
    turns = [tuple(row.values()) for row in sample_rows(sample, "conversations")]
    assert set(
        rows(
            audit_repair(
                plan_repair(spark.read.parquet(f"{sample}/conversations.parquet"))
            )
        )
    ) == reference_repairs(turns)
