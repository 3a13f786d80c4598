"""Tests that the models beat simple baselines on held-out data, avoid data leakage and handle edge cases."""

import bisect
import itertools
import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfmetrics.functions.times import instant
from shelfmetrics.models import forecast, formats, hold_wait, patrons, recommend
from shelfmetrics.queries import models as queries
from shelfmetrics.queries.defaults import (
    AS_OF,
    FORECAST_START,
    HALF_YEAR_SPLIT,
    YEAR_SPLIT,
)
from shelfmetrics.queries.statements import statement
from shelfmetrics.sources.tables import open_tables
from tests.support.results import rows, run_sql, read_source_rows
from tests.support.tables import at, write_tables


@pytest.fixture(params=["sf0.01", "sf0.1"])
def source(request, data_dir):
    return str(data_dir / request.param)


def borrowed_titles(source):
    """Return the titles each known patron borrowed before and after the train/test split."""
    patron_ids = {patron["id"] for patron in read_source_rows(source, "patron")}
    train_titles = defaultdict(set)
    test_titles = defaultdict(set)
    for usr, title, start in rows(
        run_sql(source, statement("title_loans")), "usr", "bibid", "xact_start"
    ):
        if usr in patron_ids and start:
            (train_titles if start < HALF_YEAR_SPLIT else test_titles)[usr].add(title)
    return dict(train_titles), test_titles


def collect_validated_suggestions(spark, source, train_titles):
    candidates = set().union(*train_titles.values())
    recommendations = defaultdict(list)
    for usr, *recommendation in rows(queries.recommend_titles(spark, source)):
        recommendations[usr].append(recommendation)
    assert recommendations.keys() <= train_titles.keys()
    for usr, seen in train_titles.items():
        ranks, titles, scores = (
            zip(*recommendations[usr], strict=True)
            if recommendations[usr]
            else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(10, len(candidates) - len(seen)) + 1))
        assert (
            len(set(titles)) == len(titles)
            and candidates.issuperset(titles)
            and seen.isdisjoint(titles)
        )
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, source):
    train_titles, test_titles = borrowed_titles(source)
    recommendations = collect_validated_suggestions(spark, source, train_titles)
    borrower_counts = Counter(title for seen in train_titles.values() for title in seen)
    popular = sorted(
        borrower_counts, key=lambda title: (-borrower_counts[title], title)
    )
    hits = sum(
        title in test_titles[usr]
        for usr, ranked in recommendations.items()
        for _, title, _ in ranked
    )
    baseline_hits = sum(
        len(
            test_titles[usr].intersection(
                [title for title in popular[: len(seen) + 10] if title not in seen][:10]
            )
        )
        for usr, seen in train_titles.items()
    )
    assert hits > baseline_hits


def test_recommendations_handle_edge_case_rows(spark, awkward):
    assert collect_validated_suggestions(spark, awkward, borrowed_titles(awkward)[0])


def test_recommends_remaining_titles_when_patron_borrowed_nearly_all(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(recommend, "_RANKS_PER_ROW", 7)
    loan_counts = {1: 30, 2: 27, 3: 1}
    source = write_tables(
        tmp_path,
        patron=[{"id": usr} for usr in loan_counts],
        bib_volume=[{"id": n, "record": n} for n in range(30)],
        item_copy=[{"id": n, "call_number": n} for n in range(30)],
        circulation=[
            {"id": 100 * usr + n, "usr": usr, "target_copy": n}
            for usr in loan_counts
            for n in range(loan_counts[usr])
        ],
    )
    recommendations = collect_validated_suggestions(
        spark, source, borrowed_titles(source)[0]
    )
    assert [len(recommendations[usr]) for usr in loan_counts] == [0, 3, 10]


def test_lapse_risk_meets_auc_threshold(spark, source):
    predictions = rows(queries.predict_patron_lapse(spark, source))
    loan_starts = defaultdict(list)
    for loan in read_source_rows(source, "circulation"):
        loan_starts[loan["usr"]] += filter(None, [loan["xact_start"]])
    assert [row[:2] for row in predictions] == [
        (usr, not any(HALF_YEAR_SPLIT <= start < AS_OF for start in loan_starts[usr]))
        for usr in sorted(patron["id"] for patron in read_source_rows(source, "patron"))
        if any(
            at("2024-03-01") <= start < HALF_YEAR_SPLIT for start in loan_starts[usr]
        )
    ]
    positives, negatives = (
        sorted(risk for _, lapsed, risk in predictions if lapsed is label)
        for label in (True, False)
    )
    u_statistic = (
        sum(
            bisect.bisect_left(negatives, risk) + bisect.bisect_right(negatives, risk)
            for risk in positives
        )
        / 2
    )
    assert all(0 <= risk <= 1 for *_, risk in predictions)
    assert u_statistic / len(positives) / len(negatives) >= (
        0.68 if min(len(positives), len(negatives)) >= 1000 else 0.6
    )


def test_hold_wait_predictions_beat_median_baseline(spark, source):
    holds = read_source_rows(source, "hold_request")
    fulfilled = [
        hold
        for hold in holds
        if hold["fulfillment_time"] and hold["fulfillment_time"] >= hold["request_time"]
    ]
    wait_days = {
        hold["id"]: (hold["fulfillment_time"] - hold["request_time"])
        / timedelta(days=1)
        for hold in fulfilled
    }
    median = statistics.median(
        wait_days[hold["id"]]
        for hold in fulfilled
        if hold["fulfillment_time"] < YEAR_SPLIT
    )
    ids, actual, predicted = zip(
        *rows(queries.predict_hold_wait(spark, source)), strict=True
    )
    assert list(ids) == sorted(
        hold["id"] for hold in fulfilled if hold["request_time"] >= YEAR_SPLIT
    )
    assert (
        list(actual) == pytest.approx([wait_days[hold_id] for hold_id in ids])
        and min(predicted) >= 0
    )
    error, baseline_error = (
        np.abs(np.log1p(estimate) - np.log1p(actual)).mean()
        for estimate in (predicted, median)
    )
    assert error <= 0.95 * baseline_error


def test_forecast_beats_seasonal_naive_and_recent_mean_baselines(spark, source):
    daily_rows = rows(
        run_sql(source, statement("daily_loans_outstanding")),
        "system_id",
        "calendar_day",
        "checkouts",
    )
    checkouts = {
        (system, (day - FORECAST_START).days): count
        for system, day, count in daily_rows
    }
    squared_errors = Counter()
    predictions = rows(queries.forecast_system_loans(spark, source))
    assert [row[:3] for row in predictions] == [
        row for row in daily_rows if row[1] >= FORECAST_START
    ]
    for system, day, actual, predicted in predictions:
        last_week = checkouts[system, (day - FORECAST_START).days % 7 - 7]
        mean = statistics.mean(checkouts[system, offset] for offset in range(-28, 0))
        for method, estimate in (
            ("model", predicted),
            ("last week", last_week),
            ("mean", mean),
        ):
            squared_errors[method] += (estimate - actual) ** 2
    assert squared_errors["model"] < min(
        squared_errors["last week"], squared_errors["mean"]
    )


def test_segments_have_low_variance_and_are_ordered_by_usage(spark, source):
    assignments = np.array(rows(queries.segment_patrons(spark, source)))
    non_deleted_ids = {
        patron["id"]
        for patron in read_source_rows(source, "patron")
        if not patron["deleted"]
    }
    counts = rows(run_sql(source, statement("patron_circ_counts")))
    assert assignments[:, :4].tolist() == [
        list(row[:4]) for row in counts if row[0] in non_deleted_ids
    ]
    points = np.log1p(assignments[:, 1:4])
    segments = [points[assignments[:, 4] == segment_id] for segment_id in range(5)]
    assert sum(map(len, segments)) == len(points) and np.all(
        np.diff([segment.mean() for segment in segments]) > 0
    )
    assert (
        sum(len(segment) * segment.var(axis=0).sum() for segment in segments)
        <= len(points) * points.var(axis=0).sum() / 4
    )


def test_format_classifier_beats_majority_class_baseline(spark, source):
    test_labels, train_labels = {}, []
    for bib in read_source_rows(source, "bib_record"):
        label = dict(bib["attrs"] or []).get("icon_format")
        if label is not None and bib["edit_date"] and bib["edit_date"] < YEAR_SPLIT:
            train_labels.append(label)
        else:
            test_labels[bib["id"]] = label
    predictions = rows(queries.predict_missing_format(spark, source))
    assert [row[:2] for row in predictions] == sorted(test_labels.items()) and {
        row[2] for row in predictions
    } <= set(train_labels)
    majority_class = statistics.mode(train_labels)
    gains = [
        (label == predicted) - (label == majority_class)
        for _, label, predicted in predictions
        if label is not None
    ]
    assert statistics.mean(gains) >= 0.1


def test_post_split_data_does_not_leak_into_predictions(spark, sample):
    tables = open_tables(spark, sample)

    def get_tables_before(cutoff):
        return tables.replace(
            circulation=tables.circulation.where(col("xact_start") < instant(cutoff)),
            patron_activity=tables.patron_activity.where(
                col("event_time") < instant(cutoff)
            ),
            patron=tables.patron.select("id", "home_ou", "create_date"),
        )

    for model, split, cutoff, columns in (
        (patrons.lapse_risk, HALF_YEAR_SPLIT, HALF_YEAR_SPLIT, ["patronid", "risk"]),
        (
            forecast.forecast_loans,
            FORECAST_START,
            at(str(FORECAST_START)),
            ["system_id", "predicted_loans"],
        ),
    ):
        with_future, without_future = (
            rows(model(inputs, split), *columns)
            for inputs in (tables, get_tables_before(cutoff))
        )
        assert np.allclose(with_future, without_future, atol=1e-6)


def test_models_handle_edge_case_rows(spark, awkward):
    for query in (
        queries.predict_patron_lapse,
        queries.predict_hold_wait,
        queries.forecast_system_loans,
    ):
        predictions = rows(query(spark, awkward))
        assert predictions and all(
            math.isfinite(row[-1]) and row[-1] >= 0 for row in predictions
        )
    assert {
        row[-1] for row in rows(queries.predict_missing_format(spark, awkward))
    } <= {"", "book", "dvd"}


def test_format_classifier_separates_two_classes(make_tables):
    keywords = {"book": "pages", "dvd": "videodisc"}
    examples = [
        {"title": word, "attrs": {"icon_format": label}}
        for label, word in keywords.items()
    ] * 3
    records = [{"title": "Pages"}, {"title": "Videodisc", "marc": None}, *examples]
    tables = make_tables(
        bib_record=[{"id": n, **record} for n, record in enumerate(records)]
    )
    assert rows(formats.predict_missing_formats(tables, YEAR_SPLIT)) == [
        (0, None, "book"),
        (1, None, "dvd"),
    ]


def test_format_classifier_uses_rare_token_in_large_vocabulary(make_tables):
    common_tokens = [
        "".join(letters) for letters in itertools.product("abcdefghijklmno", repeat=3)
    ]
    filler_titles = [" ".join(common_tokens[n::45]) for n in range(45)]
    examples = [
        (title, label)
        for title in [*filler_titles, ""]
        for label in ("book", "book", "dvd")
    ]
    examples += [("laserdisc", "dvd")] * 2
    records = [{"title": "Laserdisc"}, {"title": "Unheard"}]
    records += [
        {"title": title, "attrs": {"icon_format": label}} for title, label in examples
    ]
    tables = make_tables(
        bib_record=[{"id": n, **record} for n, record in enumerate(records)]
    )
    assert rows(formats.predict_missing_formats(tables, YEAR_SPLIT)) == [
        (0, None, "dvd"),
        (1, None, "book"),
    ]


@pytest.mark.parametrize("examples", [0, 1])
def test_models_handle_zero_or_one_training_example(make_tables, examples):
    early, late = at("2024-04-01"), at("2025-02-01")
    tables = make_tables(
        bib_record=[{"id": 1, "marc": None}]
        + [{"id": 2, "marc": None, "attrs": {"icon_format": "kit"}}] * examples,
        patron=[{"id": 1}],
        circulation=[{"id": 1, "usr": 1, "xact_start": late}]
        + [{"id": 2, "usr": 1, "xact_start": early}] * examples,
        hold_request=[
            {
                "id": 1,
                "target": 1,
                "hold_type": None,
                "request_time": late,
                "fulfillment_time": late,
            }
        ]
        + [
            {
                "id": 2,
                "target": 1,
                "request_time": early,
                "fulfillment_time": at("2024-04-03"),
            }
        ]
        * examples,
    )
    assert rows(formats.predict_missing_formats(tables, YEAR_SPLIT)) == [
        (1, None, "kit" if examples else "unknown")
    ]
    assert rows(hold_wait.predict_hold_waits(tables, YEAR_SPLIT)) == [
        (1, 0, 2 * examples)
    ]
    assert rows(patrons.lapse_risk(tables, HALF_YEAR_SPLIT)) == [
        (1, True, 0 if examples else 0.5)
    ]
    assert rows(patrons.cluster_patrons_by_usage(tables, AS_OF)) == [
        (1, 1, examples, 1 + examples, 0)
    ]
    assert rows(recommend.recommend_titles(tables, HALF_YEAR_SPLIT)) == []
