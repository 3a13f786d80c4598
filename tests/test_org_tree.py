"""Tests for the org unit hierarchy, including cycles, orphans, multiple roots and deep nesting."""

import random

import pytest

from shelfmetrics.operators.org_tree import Scope
from tests.support.results import rows


def path_to_root(parents, unit):
    path = []
    while unit in parents and unit not in path:
        path.append(unit)
        unit = parents[unit]
    return path


@pytest.mark.parametrize(
    "parents",
    [
        {n: n - 1 if n else None for n in range(250)},
        {n: (n + 1) % 36 for n in range(36)},
        {n: random.Random(n).choice([None, 999, *range(80)]) for n in range(80)},
    ],
    ids=["chain", "ring", "random"],
)
def test_closure_and_systems_match_parent_traversal(make_tables, parents):
    tree = make_tables(
        org_unit=[(n, f"U{n}", parent) for n, parent in parents.items()]
    ).tree
    paths = {unit: path_to_root(parents, unit) for unit in parents}
    closure = [
        (ancestor, unit, distance)
        for unit, path in paths.items()
        for distance, ancestor in enumerate(path)
    ]
    assert rows(tree.closure()) == sorted(closure)
    for unit, depth, system in rows(tree.units()):
        path = paths[unit]
        reaches_root = parents[path[-1]] is None
        assert depth == (len(path) - 1 if reaches_root else None)
        assert system == (path[-2] if reaches_root and len(path) > 1 else None)


def test_equivalent_scopes_share_state_key(make_tables):
    scopes = [
        Scope("arven"),
        Scope(" AR VEN ,arven-02,, nosuch"),
        Scope(unit_ids=(2,)),
        Scope("arven, dunek", include_descendants=False),
        Scope("nosuch"),
        Scope("'); DROP TABLE marks; --"),
    ]
    assert [
        row[1:] for row in rows(make_tables().tree.state_keys(scopes, "library"))
    ] == [
        *[(3, "library_10,11,2")] * 3,
        (2, "library_2,3"),
        *[(0, "library_-1")] * 2,
    ]


def test_short_name_containing_space_never_matches(make_tables):
    tree = make_tables(org_unit=[(1, "de pot", None)]).tree
    assert rows(tree.scope_units([Scope("de pot")])) == []
