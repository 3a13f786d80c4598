"""Synthetic library consortium data with edge-case values and one hot key per foreign key relationship.

The org hierarchy has cycles, multiple roots and a deep chain. Timestamps cluster around the cutoffs, some
foreign keys are orphaned, IDs can be negative or very large, and text is deliberately malformed.
"""

import random
from datetime import timedelta

from shelfmetrics.sources.schemas import FEED_IDS, SOURCE_SCHEMAS
from tests.support.tables import at, marc

_BASE_TIMESTAMPS = [
    at(text)
    for text in (
        "2021-03-14 09:30",
        "2022-09-01",
        "2024-01-01",
        "2024-09-01",
        "2024-11-03 08:30",
        "2025-01-01",
        "2025-03-01",
        "2025-07-01 15:00",
        "2025-08-01 15:00",
        "2025-08-01 20:00",
        "2025-08-05 19:00",
        "2025-08-30 15:00",
        "2025-09-01",
    )
]
_EXTREME_TIMESTAMPS = [
    at(text)
    for text in (
        "0999-12-30",
        "1000-01-01",
        "1000-01-02",
        "1969-12-31 23:59:59.5",
        "9999-01-01",
    )
]
_TIME_OFFSETS = [timedelta(microseconds=n) for n in (0, 0, 0, 1, -1, 120_000)] + [
    timedelta(minutes=30)
]
_TEXTS = [
    "",
    " ",
    "plain",
    "Éditions Nord,",
    " a  b   c ",
    "tab\there",
    "two\nlines",
    '"q" \\ #',
    "𠮷" * 120,
]
_ISBNS = [
    "(set)",
    "0000000000",
    "030640615X : $5",
    "030640615x",
    " 978-0-306-40615-7",
    "\t12 (pbk.)",
    "",
]
_SUBFIELDS = [
    ("024", "a", "0 11-1"),
    ("024", "a", " "),
    ("024", "A", "7"),
    ("260", "b", "ab"),
    ("260", "b", " Stra&#223;e &amp; S&#xF8;n, "),
    ("260", "c", "c1999."),
    ("260", "c", "1999, c1998"),
    ("264", "b", "[?]"),
    ("264", "c", "[2031]"),
    ("264", "c", "0007"),
]


def _build_org_tree() -> list[tuple]:
    units = [
        (1, "NETWORK", None),
        (2, "ARVEN", 1),
        (3, "Bolta", 1),
        (4, "CIRMO", 1),
        (5, "Other root", None),
        (6, "arven", 5),
        (10, "ARVEN-01", 2),
        (11, "ARVEN-02", 2),
        (12, "BOLTA-03", 3),
        (13, "de pot", 4),
        (20, "CIRMO-02", 21),
        (21, "LOOP", 20),
        (22, "BELOW-LOOP", 21),
        (23, "SELF", 23),
        (24, "ORPHAN", 999),
    ]
    return units + [(100 + n, f"DEEP-{n}", 99 + n if n else 12) for n in range(9)]


def generate_edge_case_tables(seed: int = 0, size: int = 60) -> dict[str, list]:
    """Generate rows for all source tables, with ``size`` bibliographic records."""
    rng = random.Random(seed)

    def random_ids(count: int) -> list[int]:
        return [7, -1, 0, 2**40 + 1, *rng.sample(range(8, 3 * count), count - 4)]

    def random_fk(parent_ids: list[int]) -> int:
        return rng.choices(
            [parent_ids[0], rng.choice(parent_ids), 99_999 + rng.randrange(3)],
            [33, 62, 5],
        )[0]

    def nullable(value: object, null_rate: float = 0.1) -> object:
        return None if rng.random() < null_rate else value

    def random_time() -> object:
        if rng.random() < 0.02:
            return rng.choice(_EXTREME_TIMESTAMPS)
        jitter = timedelta(seconds=rng.randrange(-400 * 86_400, 86_400)) * (
            rng.random() < 0.4
        )
        return rng.choice(_BASE_TIMESTAMPS) + rng.choice(_TIME_OFFSETS) + jitter

    def random_text() -> object:
        return nullable(rng.choice(_TEXTS))

    def random_flag() -> bool:
        return rng.random() < 0.15

    def random_isbn() -> object:
        return nullable(
            rng.choice([*_ISBNS, *[str(9780000000000 + rng.randrange(size))] * 7])
        )

    def random_marc() -> object:
        xml = marc(*rng.choices(_SUBFIELDS, k=rng.randrange(6)))
        namespaced_xml = (
            xml.replace("<", "<m:")
            .replace("<m:/", "</m:")
            .replace("record>", 'record xmlns:m="x">', 1)
        )
        return nullable(
            rng.choices(
                [xml, namespaced_xml, xml[:-4], xml + "junk", ""], [12, 4, 1, 1, 1]
            )[0]
        )

    units = [10, *(unit for unit, _, _ in _build_org_tree())]
    bibs = random_ids(size)
    volumes = random_ids(2 * size)
    items = random_ids(4 * size)
    patrons = random_ids(size)
    works = random_ids(size // 2)
    parts = random_ids(8)
    codes = list(range(4))
    lead_bibs = {work: nullable(random_fk(bibs), 0.2) for work in works}
    work_bib_pairs = [
        (rng.choice([works[0], *rng.choices(works, k=2)]), random_fk(bibs))
        for _ in range(2 * size)
    ]
    hold_targets = {
        "T": bibs,
        "V": volumes,
        "C": items,
        "P": parts,
        "M": works,
        "t": bibs,
        None: bibs,
    }
    checkouts = [
        (
            nullable(random_fk(patrons)),
            random_fk(items),
            random_fk(units),
            nullable(random_time()),
        )
        for _ in range(16 * size)
    ]
    formats = [
        {},
        {"icon_format": None},
        {"icon_format": "book"},
        {"icon_format": "dvd"},
        {"icon_format": ""},
    ]
    tables = {
        "org_unit": _build_org_tree(),
        "code_label": [
            (n, kind, random_text())
            for n in codes
            for kind in ("prefix", "suffix", "status", "location")
        ],
        "bib_record": [
            (
                n,
                random_marc(),
                nullable(random_time()),
                random_text(),
                random_text(),
                nullable([random_isbn() for _ in range(n % 3)]),
                attrs,
            )
            for n, attrs in ((n, nullable(rng.choice(formats))) for n in bibs)
        ],
        "bib_field": [
            (
                random_fk(bibs),
                rng.choice(["020", "020", "024"]),
                nullable(rng.choice("aazA")),
                random_isbn(),
            )
            for _ in range(4 * size)
        ],
        "metarecord_map": [
            (work, bib, lead_bibs[work]) for work, bib in work_bib_pairs
        ],
        "bib_volume": [
            (
                n,
                random_fk(bibs),
                random_fk(units),
                random_text(),
                random_fk(codes),
                nullable(random_fk(codes)),
                nullable(random_time()),
                n % 9 == 1,
            )
            for n in volumes
        ],
        "item_copy": [
            (
                n,
                random_text(),
                random_fk(volumes),
                nullable(random_fk(codes)),
                random_fk(units),
                random_text(),
                nullable(random_fk(codes)),
            )
            + (
                nullable(random_time()),
                nullable(random_time()),
                n % 9 == 1,
                nullable(random_fk(parts), 0.5),
            )
            for n in items
        ],
        "circulation": [
            (
                n,
                *rng.choice(checkouts),
                nullable(random_time(), 0.2),
                nullable(random_time()),
                nullable(random_time(), 0.3),
            )
            for n in random_ids(16 * size)
        ],
        "hold_request": [
            (
                n,
                hold_type,
                random_fk(hold_targets[hold_type]),
                random_fk(units),
                random_time(),
            )
            + (
                nullable(random_time(), 0.9),
                nullable(random_time(), 0.7),
                nullable(random_time(), 0.7),
            )
            for n, hold_type in (
                (n, rng.choice(list(hold_targets))) for n in random_ids(10 * size)
            )
        ],
        "patron": [
            (
                n,
                random_fk(units),
                nullable(random_time()),
                nullable(random_time()),
                nullable(random_time()),
                random_flag(),
                random_flag(),
                not random_flag(),
            )
            for n in patrons
        ],
        "patron_activity": [
            (nullable(random_fk(patrons)), random_time()) for _ in range(8 * size)
        ],
        "patron_address": [
            (
                n,
                random_fk(patrons),
                random_text(),
                "Apt 1",
                random_text(),
                None,
                nullable(rng.choice([" 01234-5678", "123", "98765\n"])),
            )
            for n in random_ids(2 * size)
        ],
    }

    def random_change(change_id: int) -> dict:
        """Build a change feed row from an existing row, with a few columns nulled and a hot, existing or new ID."""
        table = rng.choice(list(FEED_IDS))
        columns = [column.split()[0] for column in SOURCE_SCHEMAS[table].split(", ")]
        template_row = rng.choice(rng.choice([tables[table][:2], tables[table]]))
        row = {
            name: nullable(value, 0.03)
            for name, value in zip(columns[1:], template_row[1:], strict=True)
        }
        for name in (
            "edit_date",
            "last_update_time",
            "xact_finish",
            "checkin_time",
            "cancel_time",
        ):
            if name in row and rng.random() < 0.5:
                row[name] = at(
                    rng.choice(["2025-08-31 19:00", "2025-09-15", "2025-10-01"])
                ) + rng.choice(_TIME_OFFSETS)
        change_fields = {
            FEED_IDS[table]: random_fk([source_row[0] for source_row in tables[table]]),
            "change_id": change_id,
            "changed_at": random_time(),
        }
        return (
            row
            | change_fields
            | {"table_name": rng.choices([table, table.upper()], [20, 1])[0]}
        )

    changes = [random_change(n) for n in random_ids(8 * size)]
    return tables | {
        "circulation_entry": [
            (loan[0], nullable(random_time())) for loan in tables["circulation"][3:]
        ],
        "item_part_map": [
            (random_fk(parts), random_fk(items)) for _ in range(3 * size)
        ],
        "source_change": changes + changes[:size],
    }
