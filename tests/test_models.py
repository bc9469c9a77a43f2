"""Test that models beat naive baselines on holdout data, avoid leakage and handle edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens import schemas
from staylens.equivalent_sql import has_sql
from staylens.functions.stays import STAY_TYPES
from staylens.models import (
    anomalies,
    distances,
    forecast,
    queries,
    segments,
    stay_types,
)
from staylens.registry import all_queries
from tests.comparison import (
    assert_rows,
    run_reference_sql,
    collect_rows,
    collect_values,
)

CUTOFF = "2017-07-01"


def hotels_by_guest(data_dir: str, condition: str) -> dict[int, set]:
    query = f"""
        SELECT user_id, list(hotel_id) FROM dated_bookings
        WHERE user_id IS NOT NULL AND hotel_id IS NOT NULL AND {condition} GROUP BY user_id
    """
    return {guest: set(hotels) for guest, hotels in run_reference_sql(data_dir, query)}


def test_stay_type_model_beats_majority_class_baseline(spark, training_dir):
    mode_sql = "SELECT mode(stay_type) FROM dated_bookings WHERE year(check_in) = 2016"
    ((baseline,),) = run_reference_sql(training_dir, mode_sql)
    predicted = queries.stay_type_model(spark, training_dir).select(
        "stay_type", "predicted_type"
    )
    pairs = collect_rows(predicted.dropna(subset="stay_type"))
    accuracy_gain = sum(
        (label == pred) - (label == baseline) for label, pred in pairs
    ) / len(pairs)
    assert accuracy_gain > 0.1


def test_stay_type_model_covers_holdout_bookings_without_check_out_leakage(
    awkward, awkward_dir
):
    def predict(bookings):
        predicted = stay_types.predict_stay_types(
            bookings, awkward.read("hotels"), 2016, 2017
        )
        return predicted.select("id", "hotel_id", "srch_ci", "predicted_type")

    bookings = awkward.read("bookings")
    result = predict(bookings)
    masked = bookings.withColumn(
        "srch_co", F.when(F.col("srch_ci") < "2017", F.col("srch_co"))
    )

    expected_sql = (
        "SELECT id, hotel_id, srch_ci FROM dated_bookings WHERE year(check_in) = 2017"
    )
    assert_rows(
        result.drop("predicted_type"), run_reference_sql(awkward_dir, expected_sql)
    )
    assert set(collect_values(result.select("predicted_type"))) <= set(STAY_TYPES)
    assert_rows(predict(masked), collect_rows(result))


def test_distance_imputation_beats_median_baseline(spark, training_dir):
    ((median,),) = run_reference_sql(
        training_dir,
        f"SELECT median(orig_destination_distance) FROM bookings WHERE date_time < '{CUTOFF}'",
    )
    estimated = queries.distance_imputation(spark, training_dir)
    pairs = collect_rows(
        estimated.select("orig_destination_distance", "predicted_distance").dropna()
    )
    error = sum(abs(label - pred) for label, pred in pairs)
    assert error < 0.2 * sum(abs(label - median) for label, _ in pairs)


def test_distance_imputation_covers_holdout_bookings_without_label_leakage(
    awkward, awkward_dir
):
    def predict(bookings):
        estimated = distances.estimate_distances(
            bookings, awkward.read("hotels"), CUTOFF
        )
        return estimated.select("id", "user_id", "predicted_distance")

    bookings = awkward.read("bookings")
    label_col = "orig_destination_distance"
    result = predict(bookings)
    masked = bookings.withColumn(
        label_col, F.when(F.col("date_time") < CUTOFF, F.col(label_col))
    )

    expected_sql = (
        f"SELECT id, user_id FROM dated_bookings WHERE booked_at >= '{CUTOFF}'"
    )
    assert_rows(
        result.drop("predicted_distance"), run_reference_sql(awkward_dir, expected_sql)
    )
    assert all(
        0 <= miles < math.inf
        for miles in collect_values(result.select("predicted_distance"))
    )
    assert_rows(predict(masked), collect_rows(result))


def test_forecast_beats_seasonal_naive_baseline(spark, training_dir):
    daily_sql = """
        SELECT country, check_in, count(*) FROM dated_bookings JOIN hotels ON hotels.id = hotel_id
        WHERE srch_co IS NOT NULL GROUP BY ALL
    """
    actual = Counter(
        {
            tuple(key): count
            for *key, count in run_reference_sql(training_dir, daily_sql)
        }
    )
    last_week_start = date(2017, 9, 24)
    error = 0
    baseline_error = 0
    for country, day, count, pred in collect_rows(
        queries.checkin_forecast(spark, training_dir)
    ):
        assert count == actual[country, day]
        error += abs(count - pred)
        same_weekday = last_week_start + timedelta((day - last_week_start).days % 7)
        baseline_error += abs(count - actual[country, same_weekday])
    assert error < 0.9 * baseline_error


def test_forecast_covers_every_country_and_ignores_future_data(awkward):
    start_date = date(2017, 10, 1)
    daily = forecast.daily_checkins(awkward.read("bookings"), awkward.read("hotels"))
    history = daily.filter(F.col("check_in") < start_date)

    result = collect_rows(
        forecast.forecast_checkins(daily, start_date).drop("actual_count")
    )

    countries = collect_values(history.select("country").distinct())
    assert Counter(country for country, *_ in result) == dict.fromkeys(countries, 28)
    assert all(0 <= pred < math.inf for *_, pred in result)
    assert_rows(
        forecast.forecast_checkins(history, start_date).drop("actual_count"), result
    )


@pytest.mark.parametrize("days_ago", [3, 100, 360])
def test_forecast_is_robust_to_single_day_outlier(table, days_ago):
    start_date = date(2017, 10, 1)
    counts = dict.fromkeys(range(1, 500), 20) | {days_ago: 1_000_000}
    rows = [
        ("XA", str(start_date - timedelta(lag)), count) for lag, count in counts.items()
    ]
    daily = table("country string, day string, checkins bigint", rows)

    result = forecast.forecast_checkins(
        daily.withColumn("check_in", F.to_date("day")), start_date
    )

    assert collect_values(result.select("forecast")) == pytest.approx(
        [20] * 28, rel=0.1
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, training_dir):
    train = hotels_by_guest(training_dir, f"booked_at < '{CUTOFF}'")
    holdout = hotels_by_guest(training_dir, f"booked_at >= '{CUTOFF}'")
    guest_counts = Counter(hotel for hotels in train.values() for hotel in hotels)
    popular = sorted(guest_counts, key=lambda hotel: (-guest_counts[hotel], hotel))
    baseline = [
        (guest, hotel)
        for guest, booked in train.items()
        for hotel in [hotel for hotel in popular if hotel not in booked][:5]
    ]

    def count_guests_with_hit(pairs) -> int:
        return len({guest for guest, hotel in pairs if hotel in holdout.get(guest, ())})

    result = queries.hotel_recommendations(spark, training_dir).select(
        "user_id", "hotel_id"
    )
    assert count_guests_with_hit(collect_rows(result)) > 1.2 * count_guests_with_hit(
        baseline
    )


def test_recommends_five_unseen_hotels_or_all_candidates_per_guest(spark, awkward_dir):
    booked = hotels_by_guest(awkward_dir, f"booked_at < '{CUTOFF}'")
    all_hotels = set().union(*booked.values())
    recommendations = defaultdict(list)
    for guest, *entry in sorted(
        collect_rows(queries.hotel_recommendations(spark, awkward_dir))
    ):
        recommendations[guest].append(entry)

    assert recommendations.keys() == booked.keys()
    for guest, entries in recommendations.items():
        (ranks, hotels, scores), candidates = zip(*entries), all_hotels - booked[guest]
        assert set(hotels) <= candidates and len(set(hotels)) == min(5, len(candidates))
        assert ranks == (1, 2, 3, 4, 5)[: len(candidates)]
        assert list(scores) == sorted(scores, reverse=True)


def test_segments_are_compact_and_report_distance_to_centroid(spark, training_dir):
    share_exprs = ", ".join(f"avg((stay_type = '{name}')::INT)" for name in STAY_TYPES)
    profile_sql = (
        f"SELECT hotel_id, [{share_exprs}] FROM dated_bookings GROUP BY hotel_id"
    )
    profile_by_hotel = dict(run_reference_sql(training_dir, profile_sql))

    hotels, _, labels, reported = zip(
        *collect_rows(queries.hotel_stay_segments(spark, training_dir))
    )

    profiles, labels = np.array(
        [profile_by_hotel[hotel] for hotel in hotels]
    ), np.array(labels)
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    assert reported == pytest.approx(
        np.linalg.norm(profiles - centroids[labels], axis=1)
    )
    assert np.square(reported).mean() < 0.3 * profiles.var(axis=0).sum()


@pytest.mark.parametrize("profiles", [1, 2])
def test_identical_profiles_share_segment_with_few_distinct_profiles(table, profiles):
    stays = [
        (hotel, "2017-01-01", f"2017-01-0{2 + hotel % profiles}") for hotel in range(6)
    ]
    bookings = table(
        "hotel_id bigint, srch_ci string, srch_co string", [*stays, (9, "n/a", None)]
    )
    result = dict(
        collect_rows(segments.segment_hotels(bookings).select("hotel_id", "segment"))
    )
    assert result == {hotel: result[hotel % profiles] for hotel in range(6)}
    assert len(set(result.values())) == profiles


def test_booking_anomalies_are_scored_relative_to_each_hotel(table):
    rng = random.Random(1)

    def make_stay(
        booking_id: int, hotel_id: int, nights: int, rooms: int | None = 1
    ) -> dict:
        check_in = date(2017, 5, 1) + timedelta(rng.randrange(20))
        dates = {"srch_ci": str(check_in), "srch_co": str(check_in + timedelta(nights))}
        return {"id": booking_id, "hotel_id": hotel_id, "srch_rm_cnt": rooms, **dates}

    motel, resort = 1, 2
    normal = [make_stay(0, motel, 1) for _ in range(300)] + [
        make_stay(0, resort, 25) for _ in range(300)
    ]
    outliers = [
        make_stay(1, motel, 25),
        make_stay(2, resort, 1),
        make_stay(3, motel, 1, rooms=9),
    ]
    edge_cases = [
        make_stay(0, motel, 1, rooms=None),
        make_stay(4, motel, 99),
        make_stay(5, None, 1),
    ]
    bookings = table(schemas.BOOKING, normal + outliers + edge_cases)

    scored = anomalies.score_bookings(bookings, table(schemas.HOTEL, [{"id": motel}]))

    flagged = scored.filter("anomaly_score > 0").select("id", "main_reason")
    assert_rows(flagged, [(1, "nights"), (2, "nights"), (3, "rooms")])
    assert scored.count() == len(normal + outliers) + 1


@pytest.mark.parametrize("name", [name for name in all_queries() if not has_sql(name)])
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert all_queries()[name](spark, empty_dir).isEmpty()
