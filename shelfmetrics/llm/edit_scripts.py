"""Compute minimum-cost edit scripts that make turns alternate, using min-plus products over runs of equal turns.

A conversation is well-formed if its role initials match ``(s?(ua)+)?``. The automaton reads each turn as a
*symbol* encoding its role initial and fault. A *transition* maps each pair of states to the cost and script of
the cheapest path between them, so a run of n equal turns needs one product per bit of n (repeated squaring).

A script is a string of K (keep), R (change role), D (delete) and I (insert). Scripts for the same turns are never
prefixes of one another, so breaking cost ties lexicographically per subpath gives the smallest script overall.
"""

from dataclasses import dataclass
from itertools import groupby

FAULTS = (None, "truncated", "blank", "duplicate")
ROLE_INITIALS = "sua?"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

# Maps each state to the only role that an insertion or role change can supply, and the resulting state.
EXPECTED_TURNS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}

Transition = dict[tuple[int, int], tuple[int, str]]


def meaning(symbol: int) -> tuple[str | None, str]:
    """Decode a symbol into its fault and role initial."""
    fault_index, role_index = divmod(symbol, len(ROLE_INITIALS))
    return FAULTS[fault_index], ROLE_INITIALS[role_index]


def product(first: Transition, second: Transition) -> Transition:
    """Return the min-plus product of two transitions, applying ``first`` and then ``second``."""
    best_paths: Transition = {}
    for (source, first_target), (first_cost, first_script) in first.items():
        for (second_source, target), (second_cost, second_script) in second.items():
            if second_source == first_target:
                path = first_cost + second_cost, first_script + second_script
                best_paths[source, target] = min(
                    path, best_paths.get((source, target), path)
                )
    return best_paths


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation and the penalty for retaining a truncated turn. Keeping a turn has no base cost."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("edits must have positive costs")

    def of(self, edit: str, fault: str | None = None) -> int:
        """Return the cost of applying an edit (K, R, D or I) to a turn with the given fault."""
        base_cost = {"K": 0, "R": self.rerole, "D": self.delete, "I": self.insert}[edit]
        return base_cost + self.truncated * (fault == "truncated" and edit in "KR")


class TransitionCache:
    """Compute transitions for symbol sequences, caching each symbol's transition raised to powers of two."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._powers: dict[int, list[Transition]] = {}
        self.ending: Transition = {
            (state, END): (n_missing * costs.insert, "I" * n_missing)
            for state, n_missing in {
                START: 0,
                AFTER_SYSTEM: 2,
                AFTER_USER: 1,
                AFTER_ASSISTANT: 0,
            }.items()
        }

    def _of_symbol(self, symbol: int) -> Transition:
        """Build one turn's transition with at most one prior insertion; a second would cycle back to the same role."""
        fault, role_initial = meaning(symbol)
        insertions, edits = {}, {}
        for state, (expected_role, next_state) in EXPECTED_TURNS.items():
            insertions[state, state], insertions[state, next_state] = (0, ""), (
                self._costs.insert,
                "I",
            )
            edits[state, state] = "D"
            if fault not in ("blank", "duplicate"):
                edits[state, next_state] = (
                    "K" if role_initial == expected_role[0] else "R"
                )
                if (state, role_initial) == (START, "s"):
                    edits[state, AFTER_SYSTEM] = "K"
        return product(
            insertions,
            {
                states: (self._costs.of(edit, fault), edit)
                for states, edit in edits.items()
            },
        )

    def _power(self, symbol: int, bit: int) -> Transition:
        if symbol not in self._powers:
            self._powers[symbol] = [self._of_symbol(symbol)]
        powers = self._powers[symbol]
        while len(powers) <= bit:
            powers.append(product(powers[-1], powers[-1]))
        return powers[bit]

    def across(self, symbols: list[int], *entry_states: int) -> Transition:
        """Return the cheapest paths through ``symbols`` from each entry state to every reachable state."""
        paths: Transition = {(state, state): (0, "") for state in entry_states}
        for symbol, run in groupby(symbols):
            run_length = len(list(run))
            for bit in range(run_length.bit_length()):
                if run_length >> bit & 1:
                    paths = product(paths, self._power(symbol, bit))
        return paths

    def script(self, symbols: list[int], entry: int = START, goal: int = END) -> str:
        """Return the minimum-cost edit script for ``symbols`` from state ``entry`` to state ``goal``."""
        paths = self.across(symbols, entry)
        return (product(paths, self.ending) if goal == END else paths)[entry, goal][1]
