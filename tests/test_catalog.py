"""Tests for catalog records: MARC XML parsing is compared with expat, and exported fields with known values."""

import random
from xml.parsers import expat

import pytest

from shelfmetrics.functions import marc as marc_functions
from shelfmetrics.operators import catalog
from shelfmetrics.reports.collection import find_duplicate_clusters
from tests.support.results import rows, read_source_rows
from tests.support.tables import marc

VALID_MARC = marc(("024", "a", "1"))

# Synthetic test data: well-formed edge cases, followed by deliberately malformed records.
EDGE_CASE_MARC = [
    "<record/>",
    '<?xml version="1.0"?>\n<!-- exported --><record></record>\n<!-- end -->',
    "\ufeff" + VALID_MARC,
    '<m:record xmlns:m="x"><m:datafield tag="024"><m:subfield code="a">1</m:subfield></m:datafield></m:record>',
    "<record><datafield/><datafield><subfield/><subfield>no code</subfield></datafield></record>",
    "<record><datafield tag='&#48;24'><subfield code=' a'>007</subfield></datafield></record>",
    marc(
        ("024", "a", "a<!-- note --> b"),
        ("024", "a", "a <![CDATA[<m:b><!--]]> c"),
        ("024", "a", "a<?x y?>b"),
    ),
    marc(
        ("500", "a", '&lt;datafield tag="260"&gt; is quoted here'),
        ("2600", "b", "no"),
        ("260", "b", "yes"),
    ),
    marc(
        ("260", "b", "&#32; &#x20BB7;&amp;lt;\r\n"),
        ("260", "b", "null"),
        ("260", "b", " \t"),
    ),
    marc(
        ("260", "b", "a<i>b</i>c"),
        ("260", "b", "<b x='>'>d<m:br/></b><![CDATA[<i></subfield>]]>e"),
    ),
    VALID_MARC + "<?note end?><!-- a - b -->",
]
MALFORMED_MARC = [
    None,
    "",
    " ",
    "record not converted",
    VALID_MARC[:-1],
    VALID_MARC[:-9],
    VALID_MARC + "junk",
    VALID_MARC + VALID_MARC,
    VALID_MARC + "</record>",
    "<record/>" + VALID_MARC,
    ' <?xml version="1.0"?>' + VALID_MARC,
    '<record a="1" a="2"></record>',
    "<record><a:datafield></b:datafield></record>",
    "<record><!-- a -- b --></record>",
    *(
        VALID_MARC + suffix
        for suffix in (
            "<!-- a -- b -->",
            "<!-- a --->",
            "<!-- \x01 -->",
            '<?xml version="1.0"?>',
            "<? a?>",
        )
    ),
    VALID_MARC.replace("</record>", "<leader>a & b</leader></record>"),
    *(
        marc(("500", "a", text))
        for text in ("&nbsp;", "&#1;", "\x01", "]]>", "&#xD800;", "\uffff")
    ),
]


def parse_subfields(xml):
    """Parse a record with expat and return its non-blank subfields, or None if it is not well-formed."""
    path, fields = [], []

    def handle_start_element(name, attributes):
        path.append(name.rpartition(":")[2])
        if path[1:] == ["datafield"]:
            fields.append((attributes.get("tag"), []))
        elif path[1:] == ["datafield", "subfield"]:
            fields[-1][1].append([attributes.get("code"), ""])

    def handle_character_data(text):
        if path[1:3] == ["datafield", "subfield"]:
            fields[-1][1][-1][1] += text

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.CharacterDataHandler = (
        handle_start_element,
        handle_character_data,
    )
    parser.EndElementHandler = lambda name: path.pop()
    try:
        parser.Parse(xml or "", True)
    except expat.ExpatError:
        return None
    return [
        (field_no, subfield_no, tag, code, text.strip(" \t\r\n"))
        for field_no, (tag, subfields) in enumerate(fields, start=1)
        for subfield_no, (code, text) in enumerate(subfields, start=1)
        if text.strip(" \t\r\n")
    ]


@pytest.fixture(scope="module")
def records(sample):
    """Return the cases above, the sample records, and copies of the samples with a random single-character mutation."""
    rng = random.Random(1)
    originals = [
        row["marc"] for row in read_source_rows(sample, "bib_record") if row["marc"]
    ]
    mutated = []
    for xml in originals * 3:
        offset = rng.randrange(xml.find("?>") + 2, len(xml))
        mutated.append(
            xml[:offset]
            + rng.choice(["", "", *"<>&\"' /=x\n"])
            + xml[offset + rng.randrange(2) :]
        )
    return EDGE_CASE_MARC + MALFORMED_MARC + originals + mutated


def test_expat_accepts_edge_cases_and_rejects_malformed_cases():
    assert all(parse_subfields(xml) is not None for xml in EDGE_CASE_MARC)
    assert all(parse_subfields(xml) is None for xml in MALFORMED_MARC)


def test_exploded_subfields_match_expat(make_tables, records):
    bibs_df = make_tables(
        bib_record=[{"id": n, "marc": xml} for n, xml in enumerate(records)]
    ).bib_record
    expected = [
        (n, *subfield)
        for n, xml in enumerate(records)
        for subfield in parse_subfields(xml) or []
    ]
    assert set(rows(catalog.explode_subfields(bibs_df))) ^ set(expected) == set()


def test_dtd_entities_are_not_expanded(make_tables):
    xml = '<!DOCTYPE record [<!ENTITY own "text">]>' + marc(("245", "a", "&own;"))
    bibs_df = make_tables(bib_record=[{"id": 1, "marc": xml}]).bib_record
    assert rows(catalog.with_marc_fields(bibs_df), "well_formed") == [(False,)]


def test_pruning_records_by_tag_preserves_validity_and_values(make_tables, records):
    bibs_df = make_tables(
        bib_record=[{"id": n, "marc": xml} for n, xml in enumerate(records)]
    ).bib_record
    values_col = marc_functions.subfield_values("fields", "260", "b").alias("values")
    actual = dict(rows(catalog.parsed(bibs_df, ["260"]).select("id", values_col)))
    for n, xml in enumerate(records):
        subfields = parse_subfields(xml)
        expected = (
            None
            if subfields is None
            else [row[4] for row in subfields if row[2:4] == ("260", "b")]
        )
        assert actual[n] == expected, xml


@pytest.mark.parametrize(
    ("column", "xml", "expected"),
    [
        ("upc", marc(("024", "a", "222"), ("024", "a", "0 11-1")), '["222","0 11 1"]'),
        ("upc", marc(("024", "a", ""), ("024", "A", "1")), None),
        ("upc", "<record><datafield", None),
        (
            "publication_date",
            marc(("264", "c", "2005"), ("260", "c", "c1999.")),
            '["1999"]',
        ),
        (
            "publication_date",
            marc(("260", "c", "1999, c1998"), ("264", "c", "[2005]")),
            '["2005"]',
        ),
        (
            "publication_date",
            marc(("260", "c", "&#169;2017"), ("260", "c", "２０１０")),
            '["2017"]',
        ),
        (
            "publisher",
            marc(("260", "b", "ab"), ("264", "b", "Éditions Nord,")),
            '["editions nord"]',
        ),
        ("publisher", marc(("260", "b", "[?]"), ("264", "b", "Nord")), '[""]'),
    ],
)
def test_extracts_marc_fields(make_tables, column, xml, expected):
    bibs_df = make_tables(bib_record=[{"id": 1, "marc": xml}]).bib_record
    assert rows(catalog.with_marc_fields(bibs_df), column) == [(expected,)]


def test_isbns_are_ranked_and_fall_back_to_summary(make_tables):
    tables = make_tables(
        bib_record=[
            {"id": n, "summary_isbn": [None, "111 (pbk.)", "2222"] if n < 5 else []}
            for n in range(1, 6)
        ],
        bib_field=[
            (1, "020", "a", "0306406152 : $5"),
            (1, "020", "z", " 9780306406157 (pbk.)"),
            (1, "020", "a", "0306406152"),
            (2, "020", "a", "(set)"),
            (3, "020", "a", "978-0-306-40615-7"),
            (4, "020", "c", "5"),
        ],
    )
    indexed_isbns = ['["9780306406157","0306406152","0306406152"]', '[""]']
    for use_summary, fallback_isbns in (
        (True, ['["2222","111"]'] * 2),
        (False, [None] * 2),
    ):
        actual = rows(
            catalog.with_isbn(tables.bib_record, tables.bib_field, use_summary),
            "id",
            "isbn",
        )
        assert [isbn for _, isbn in actual] == [*indexed_isbns, *fallback_isbns, None]


def test_duplicate_clusters_ignore_placeholder_isbns_and_unknown_records(make_tables):
    isbns_by_record = {
        1: ["030640615X", "0000000000"],
        2: ["0-306-40615-x (pbk.)"],
        4: ["0000000000", "0000000001"],
        5: ["0000000000001", "9780000000002"],
        6: ["9780000000003"],
        99: ["9780000000002", "9780000000003"],
    }
    tables = make_tables(
        bib_record=[{"id": n} for n in range(1, 7)],
        bib_field=[
            {"record": n, "value": isbn}
            for n, isbns in isbns_by_record.items()
            for isbn in isbns
        ],
        metarecord_map=[(1, 2, 2), (1, 3, 2), (1, 3, 2)],
    )
    assert rows(find_duplicate_clusters(tables)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]
