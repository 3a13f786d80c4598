"""Unicode compatibility decomposition (NFKD) as a Spark SQL expression, since Spark has no built-in for it.

The lookup tables are generated from Python's ``unicodedata``. They omit combining marks, so the
result is only suitable for callers that strip marks anyway.
"""

import re
import unicodedata
from functools import cache
from itertools import groupby

# No code point at or above this limit has a decomposition.
_CODE_POINT_LIMIT = 0x30000

# Hangul decomposes algorithmically, given the first syllable and the (first code point, count) of each jamo type.
_HANGUL_SYLLABLE_BASE = 0xAC00
_INITIALS = (0x1100, 19)
_VOWELS = (0x1161, 21)
_FINALS = (0x11A8, 27)

# Start of a long range of printable characters, used to encode lookup indices.
_INDEX_CODE_POINT_BASE = 0x4E00


def _sql_literal(text: str) -> str:
    return (
        "'"
        + re.sub(r"[\x00-\x1f$'\\]", lambda match: f"\\u{ord(match[0]):04x}", text)
        + "'"
    )


@cache
def _spellings() -> dict[str, str]:
    """Map each character with a listed decomposition to its NFKD form without combining marks."""
    decomposable = filter(unicodedata.decomposition, map(chr, range(_CODE_POINT_LIMIT)))
    return {
        char: "".join(
            part
            for part in unicodedata.normalize("NFKD", char)
            if not unicodedata.category(part).startswith("M")
        )
        for char in decomposable
    }


def _character_class(code_points: list[int]) -> str:
    runs = (
        [code for _, code in run]
        for _, run in groupby(enumerate(code_points), lambda pair: pair[1] - pair[0])
    )
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


def _expand_characters_sql(text: str) -> str:
    """Expand the rare characters that decompose into several, such as ligatures and Hangul syllables.

    The text is split before each such character, and ``translate``, which uses a hash table, maps it to the
    index of its decomposition. This costs one lookup per expanded character and none for other characters.
    """

    def jamo_sql(jamo_range: tuple[int, int], index: str, length: str = "1") -> str:
        return f"substring('{''.join(chr(jamo_range[0] + n) for n in range(jamo_range[1]))}', int({index}), {length})"

    expansions = {
        char: decomposition
        for char, decomposition in _spellings().items()
        if len(decomposition) > 1
    }
    index_chars = "".join(
        chr(_INDEX_CODE_POINT_BASE + n) for n in range(len(expansions))
    )
    lookup_index = f"ascii(translate(left(piece, 1), {_sql_literal(''.join(expansions))}, '{index_chars}')) - {_INDEX_CODE_POINT_BASE}"
    lookup_table = _sql_literal("\t".join(expansions.values()))
    syllable_index = f"(ascii(piece) - {_HANGUL_SYLLABLE_BASE})"
    num_finals = _FINALS[1] + 1
    last_syllable = _HANGUL_SYLLABLE_BASE + _INITIALS[1] * _VOWELS[1] * num_finals - 1
    expandable_chars = f"{chr(_HANGUL_SYLLABLE_BASE)}-{chr(last_syllable)}{_character_class([*map(ord, expansions)])}"
    expanded_char = rf"""CASE
        WHEN place = 0 THEN ''
        WHEN ascii(piece) >= {_HANGUL_SYLLABLE_BASE} AND ascii(piece) <= {last_syllable}
            THEN {jamo_sql(_INITIALS, f"1 + {syllable_index} DIV {_VOWELS[1] * num_finals}")}
                || {jamo_sql(_VOWELS, f"1 + {syllable_index} DIV {num_finals} % {_VOWELS[1]}")}
                || {jamo_sql(_FINALS, f"{syllable_index} % {num_finals}", f"least({syllable_index} % {num_finals}, 1)")}
        ELSE get(split({lookup_table}, '\t'), {lookup_index})
    END"""
    segments = rf"regexp_extract_all(' ' || {text}, r'(?s).(?:\p{{ASCII}}++|[^{expandable_chars}])*+', 0)"
    expanded_text = f"array_join(transform({segments}, (piece, place) -> {expanded_char} || substring(piece, 2)), '')"
    return rf"if({text} RLIKE r'(?=\P{{ASCII}})[{expandable_chars}]', {expanded_text}, {text})"


def strip_accents_sql(text: str) -> str:
    """Apply NFKD decomposition to the text and remove combining marks."""
    replacements = {
        char: decomposition
        for char, decomposition in _spellings().items()
        if len(decomposition) == 1
    }
    removed_chars = [
        char for char, decomposition in _spellings().items() if not decomposition
    ]
    translate_args = f"{_sql_literal(''.join([*replacements, *removed_chars]))}, {_sql_literal(''.join(replacements.values()))}"
    return rf"regexp_replace(translate({_expand_characters_sql(text)}, {translate_args}), r'\p{{M}}', '')"
