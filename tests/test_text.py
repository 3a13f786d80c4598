"""Tests for text normalization, list formatting, shelf marks and timestamp helpers."""

import time
import unicodedata
from datetime import date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, expr, lit

from shelfmetrics.functions import text, times
from shelfmetrics.session import create_local_df
from tests.support.results import rows
from tests.support.tables import at

# Python and the JVM use different Unicode versions, so only use characters that have the same category in both.
STABLE_UNICODE_CHARACTERS = [
    chr(code)
    for code in range(0x21000)
    if unicodedata.ucd_3_2_0.category(chr(code))
    == unicodedata.category(chr(code))
    not in ("Cn", "Cs")
]


def apply(spark, expression, data_type, values):
    df = create_local_df(spark, enumerate(values), f"n int, value {data_type}")
    return [result for _, result in rows(df.select("n", expression.alias("result")))]


def normalize(value):
    letters = "".join(
        c
        for c in unicodedata.normalize("NFKD", value)
        if unicodedata.category(c)[0] != "M"
    )
    letters = letters.lower().translate(
        str.maketrans(text.LETTER_TRANSLITERATIONS | dict.fromkeys("'’[]"))
    )
    return " ".join(
        "".join(
            c if unicodedata.category(c)[0] in "LN" or c in "&+#@" else " "
            for c in letters
        ).split()
    )


def test_text_normalization(spark):
    cases = {
        "Éditions Nord,": "editions nord",
        "E\u0301ditions  Nord": "editions nord",
        "L'Œuvre [d’Ægir] – Straße": "loeuvre daegir strasse",
        "C++ & C# @home_1": "c++ & c# @home 1",
        "ﬁn ２０": "fin 20",
        "[?]": "",
        None: None,
    }
    assert apply(spark, text.normalized("value"), "string", cases) == list(
        cases.values()
    )


def test_normalization_matches_reference_across_unicode_scripts(spark):
    values = [
        "".join(STABLE_UNICODE_CHARACTERS[start : start + 7])
        for start in range(0, len(STABLE_UNICODE_CHARACTERS), 7)
    ]
    assert apply(spark, text.normalized("value"), "string", values) == [
        *map(normalize, values)
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(STABLE_UNICODE_CHARACTERS[:0x2000]), min_size=20))
def test_normalization_is_idempotent(spark, values):
    normalized_values = apply(spark, text.normalized("value"), "string", values)
    assert (
        apply(spark, text.normalized("value"), "string", normalized_values)
        == normalized_values
    )


def test_normalizing_ligatures_is_not_much_slower_than_accents(spark):
    def time_normalization(title: str) -> float:
        df = spark.range(0, 40_000, 1, 1).select(
            concat(lit(title), "id").alias("value")
        )
        start = time.perf_counter()
        df.select(text.normalized("value")).write.format("noop").mode("append").save()
        return time.perf_counter() - start

    titles = [
        "Les difficultés de la fin d'été, définies ici ",
        "Les diﬃcultés de la ﬁn d'été, déﬁnies ici ",
    ]
    accent_secs, ligature_secs = map(
        min, zip(*([*map(time_normalization, titles)] for _ in range(4)), strict=True)
    )
    assert ligature_secs < 3 * accent_secs


def test_format_list(spark):
    lists = [None, [], ["a", None], ["12X (pbk.)", "3-4", "3-4"], ["?"]]
    expected = [None, "", None, '["12x pbk","3 4","3 4"]', '[""]']
    assert apply(spark, text.format_list("value"), "array<string>", lists) == expected
    assert apply(spark, text.format_list_or_null("value"), "array<string>", [[]]) == [
        None
    ]


def test_text_is_truncated_before_tabs_are_removed(spark):
    values = ["\t" + "a" * 120, "𠮷" * 101, "a\nb", None]
    assert apply(
        spark, expr(text.truncate_text_sql("value", 100)), "string", values
    ) == ["a" * 99, "𠮷" * 100, "a\nb", None]


def test_shelf_marks(spark):
    parts = [
        ("R", "A  B  C", ""),
        (None, " A  B", None),
        ("", "A\tB", "v.1"),
        (None, None, None),
    ]
    df = create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(parts)],
        "n int, a string, b string, c string",
    )
    marks_df = df.select(
        "n",
        text.shelf_mark("a", "b", "c"),
        text.shelf_mark("a", "b", "c", first_gap_only=True),
    )
    assert [row[1:] for row in rows(marks_df)] == [
        ("R A B C", "R A B  C"),
        ("A B", "A  B"),
        ("A\tB v.1", "A\tB v.1"),
        ("", ""),
    ]


def test_timestamps_use_utc_across_session_time_zone_dst_transitions(spark):
    literals = [
        "2024-11-03 08:30:00",
        "2024-11-03 09:30:00.12",
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59.5",
    ]
    instants = [*map(at, literals)]
    assert apply(spark, times.format_timestamp("value"), "timestamp", instants) == [
        f"{s}+00" for s in literals
    ]
    assert (
        apply(
            spark,
            times.parse_timestamp(times.format_timestamp("value")),
            "timestamp",
            instants,
        )
        == instants
    )
    assert apply(spark, times.utc_date("value"), "timestamp", instants) == [
        ts.date() for ts in instants
    ]


def test_year_starts_at_midnight_utc(spark):
    boundaries = [
        at("2024-12-31 23:59:59.999999"),
        at("2025-01-01"),
        at("2026-01-01"),
        None,
    ]
    in_2025 = expr(times.in_year_sql("value", at("2025-06-01")))
    assert apply(spark, in_2025, "timestamp", boundaries) == [False, True, False, None]


def test_calendar_arithmetic():
    assert times.subtract_years(at("2024-02-29 10:00"), 3) == at("2021-02-28 10:00")
    assert times.add_months(at("2025-08-31"), 4).date() == date(2025, 12, 31)
    assert times.add_months(at("2025-03-01"), -6) == at("2024-09-01")
    assert times.as_utc(
        datetime(2025, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    ) == at("2024-12-31 22:00")
    assert times.from_micros(times.to_micros(datetime(1000, 1, 1))) == at("1000-01-01")
