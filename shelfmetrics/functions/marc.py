"""Parse MARC XML records with a single ``from_xml`` pass. Malformed records yield null instead of raising an error.

Records that use their own entity declarations also yield null, because entity expansion could exhaust
memory or read files (XXE). The ``*_sql`` functions return SQL strings, shared by DataFrames and SQL definitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from shelfmetrics.functions.text import strip_whitespace_sql

UPC_TAG = "024"
IMPRINT_TAGS = ("260", "264")

_RECORD_SCHEMA = (
    "datafield array<struct<_tag: string, subfield: array<struct<_code: string, _VALUE: string>>>>, "
    "end_of_text string, _corrupt_record string"
)
_XML_OPTIONS = "map('mode', 'PERMISSIVE', 'columnNameOfCorruptRecord', '_corrupt_record', 'ignoreSurroundingSpaces', 'false')"
_CONTROL_CHARS = "".join(
    rf"\x{code:02x}" for code in range(32) if chr(code) not in "\t\n\r"
)

# Well-formed comments and processing instructions, and namespace prefixes. CDATA is matched only to preserve it.
_CDATA = r"<!\[CDATA\[.*?\]\]>"
_IGNORABLE_MARKUP = (
    rf"(?s)({_CDATA})|<!--(?:[^-{_CONTROL_CHARS}]++|-(?!-))*+-->|\A\ufeff?<\?xml\s.*?\?>"
    rf"|<\?(?!(?i:xml)[\s?])[\p{{L}}_:][^\s?<>]*+(?:\s[^{_CONTROL_CHARS}]*?)?\?>|(</?)[^\s<>/:!?]+:"
)

# Markup nested in a subfield: one pattern detects that it may be present, another matches its individual tags.
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_HAS_INNER_TAG = rf"<subfield{_ATTRIBUTES}(?<!/)>[^<]*+<(?!/subfield)"
_NON_SUBFIELD_TAG = r"<(?!/?subfield[\s/>])"
_INNER_TAG = rf"(?s)({_CDATA})|{_NON_SUBFIELD_TAG}{_ATTRIBUTES}>(?=(?:[^<]++|{_CDATA}|{_NON_SUBFIELD_TAG})*+</subfield)"

_LAST_TAG = r"</[^<>]++>\s*+\z"
_EMPTY_ROOT = r"\A\ufeff?(?:\s*+<[?!][^<>]*+>)*+\s*+<[^<>]+/>\s*+\z"

# The standard record layout. Every match is well-formed XML, but many well-formed records do not match.
_UNESCAPED_CHARS = f"[^{_CONTROL_CHARS}<&>]*+"
_ENTITY_REF = r"&(?:amp|lt|gt|quot|apos|#[1-9]\d{2,3}|#x[2-9A-Fa-f]\p{XDigit}{1,2});"
_TEXT = f"{_UNESCAPED_CHARS}(?:{_ENTITY_REF}{_UNESCAPED_CHARS})*+"
_OPTIONAL_WHITESPACE = r"[ \t\n\r]*+"
_VALUE = r"""(?:"[\w ]*+"|'[\w ]*+')"""
_INDICATORS = f" ind1={_VALUE} ind2={_VALUE}"
_STANDARD_RECORD = (
    rf'\A(?:<\?xml version="1\.0"(?: encoding="UTF-8")?\?>)?{_OPTIONAL_WHITESPACE}<((?:[a-z]++:)?)record'
    rf'(?: ([a-zA-Z]++(?::[a-zA-Z]++)?)="[\w :/.-]*+"(?![^>]* \2=))*+>{_OPTIONAL_WHITESPACE}'
    rf"(?:(?:<\1datafield(?: tag={_VALUE}(?:{_INDICATORS})?|{_INDICATORS} tag={_VALUE})>{_OPTIONAL_WHITESPACE}"
    rf"(?:<\1subfield code={_VALUE}(?:>{_TEXT}</\1subfield>|/>){_OPTIONAL_WHITESPACE})*+</\1datafield>"
    rf"|<\1controlfield tag={_VALUE}>{_TEXT}</\1controlfield>"
    rf"|<\1leader>{_TEXT}</\1leader>){_OPTIONAL_WHITESPACE})*+"
    rf"</\1record>{_OPTIONAL_WHITESPACE}\z"
)


def _regex_literal(regex: str) -> str:
    return "r'" + regex.replace("'", r"\x27") + "'"


def _has_noncharacter_sql(xml: str) -> str:
    """Check for U+FFFE and U+FFFF, which XML forbids but ``from_xml`` accepts."""
    return rf"(contains({xml}, '\uFFFE') OR contains({xml}, '\uFFFF'))"


def _parse_xml_sql(xml: str) -> str:
    return f"from_xml({xml}, '{_RECORD_SCHEMA}', {_XML_OPTIONS})"


def prune_record_sql(xml: str, tags: Sequence[str]) -> str:
    """Prune a record to the data fields with the given tags, making it several times cheaper to parse.

    Only records with the standard layout are pruned. All others are left intact for the parser to validate.
    """
    is_standard = f"{xml} RLIKE {_regex_literal(_STANDARD_RECORD)} AND NOT {_has_noncharacter_sql(xml)}"
    field_pattern = rf"""(?s)datafield(?:{_INDICATORS})? tag=.(?:{"|".join(tags)})["'][^<>]*+>.*?datafield>"""
    pruned = f"concat_ws('<', '<record>', regexp_extract_all({xml}, {_regex_literal(field_pattern)}, 0), '/record>')"
    return f"if({is_standard}, regexp_replace({pruned}, '(</?)[a-z]++:', '$1'), {xml})"


def _sanitize_xml_sql(xml: str) -> str:
    """Strip markup that ``from_xml`` mishandles: it skips namespace-prefixed elements and truncates text at
    comments and nested tags. Records are validated first, so that stripping cannot hide malformed XML.
    """
    needs_sanitizing = (
        f"contains({xml}, ':datafield') OR contains({xml}, ':subfield') OR contains({xml}, '<!--') "
        f"OR contains(substring({xml}, 2), '<?') OR {xml} RLIKE {_regex_literal(_HAS_INNER_TAG)}"
    )
    stripped = f"regexp_replace({xml}, {_regex_literal(_IGNORABLE_MARKUP)}, '$1$2')"
    return f"""CASE
        WHEN NOT ({needs_sanitizing}) THEN {xml}
        WHEN {xml} RLIKE {_regex_literal(_STANDARD_RECORD)} THEN {stripped}
        WHEN {_parse_xml_sql(xml)}._corrupt_record IS NULL THEN regexp_replace({stripped}, {_regex_literal(_INNER_TAG)}, '$1')
    END"""


def datafields_sql(xml: str) -> str:
    """Extract a record's data fields in document order, or null if the XML is malformed.

    ``from_xml`` stops at the end of the root element. A sentinel element inserted before the last tag
    detects trailing content after the root.
    """
    with_sentinel = f"regexp_replace({_sanitize_xml_sql(xml)}, {_regex_literal(_LAST_TAG)}, '<end_of_text>1</end_of_text>$0')"
    is_fully_parsed = (
        f"parsed.end_of_text IS NOT NULL OR {xml} RLIKE {_regex_literal(_EMPTY_ROOT)}"
    )
    is_valid = f"parsed._corrupt_record IS NULL AND ({is_fully_parsed}) AND NOT {_has_noncharacter_sql(xml)}"
    # Bind the parsed record through a single-element array, so it is parsed once however often it is referenced.
    return f"transform(array({_parse_xml_sql(with_sentinel)}), parsed -> if({is_valid}, coalesce(parsed.datafield, array()), NULL))[0]"


def _subfield_values_sql(fields: str, tag: str, code: str) -> str:
    matching_fields = (
        f"filter({fields}, f -> f._tag = '{tag}' AND f.subfield IS NOT NULL)"
    )
    matching_subfields = (
        f"filter(flatten({matching_fields}.subfield), s -> s._code = '{code}')"
    )
    return f"array_compact(transform({matching_subfields}, s -> {strip_whitespace_sql('s._VALUE')}))"


def subfield_values(fields: str, tag: str, code: str) -> Column:
    """Extract the non-blank values of a subfield from a ``datafields`` column, in document order."""
    return expr(_subfield_values_sql(fields, tag, code))


def _imprint_sql(fields: str, code: str, clean: str, usable: str) -> str:
    """Extract valid values from the older imprint field (260), falling back to the newer one (264), then to null."""
    values_260, values_264 = (
        f"filter(transform({_subfield_values_sql(fields, tag, code)}, v -> {clean}), v -> {usable})"
        for tag in IMPRINT_TAGS
    )
    return f"get(filter(array({values_260}, {values_264}), found -> array_size(found) > 0), 0)"


def export_lists_sql(fields: str) -> dict[str, str]:
    """Build SQL for the exported lists: UPCs, four-digit publication dates, and publishers over two characters long."""
    return {
        "upc": _subfield_values_sql(fields, UPC_TAG, "a"),
        "publication_date": _imprint_sql(
            fields, "c", clean="regexp_replace(v, '[^0-9]', '')", usable="length(v) = 4"
        ),
        "publisher": _imprint_sql(fields, "b", clean="v", usable="length(v) > 2"),
    }
