"""Tests that approximate aggregates stay within their error bounds, even for saturated sketches."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from staylens.guests import counts
from staylens.guests.queries import approx_guests_rollup, approx_returning_guests
from staylens.weather.queries import approx_temperature_quantiles
from tests.comparison import assert_rows, run_reference_sql, collect_rows


def test_guest_rollup_is_exact_at_low_cardinality(spark, awkward_dir):
    reference_sql = """
        SELECT ['hotel', 'country', NULL, 'all'][grouping(country, hotel_id) + 1],
            country, hotel_id, count(DISTINCT user_id)
        FROM bookings JOIN hotels ON hotels.id = hotel_id
        WHERE user_id IS NOT NULL
        GROUP BY ROLLUP (country, hotel_id)
    """
    assert_rows(
        approx_guests_rollup(spark, awkward_dir),
        run_reference_sql(awkward_dir, reference_sql),
    )


def test_returning_guest_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    reference_sql = """
        SELECT hotel_id, count_if(earlier), count_if(later), count_if(earlier AND later)
        FROM (
            SELECT hotel_id,
                bool_or(year(check_in) = 2016) AS earlier, bool_or(year(check_in) = 2017) AS later
            FROM dated_bookings
            WHERE user_id IS NOT NULL AND hotel_id IS NOT NULL AND year(check_in) IN (2016, 2017)
            GROUP BY hotel_id, user_id
        )
        GROUP BY hotel_id
    """
    assert_rows(
        approx_returning_guests(spark, awkward_dir),
        run_reference_sql(awkward_dir, reference_sql),
    )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark, table):
    row_id, parity = F.col("id"), F.col("id") % 2
    bookings = spark.range(600_000).select(
        (F.floor(row_id / 2) + parity * 200_000).cast("int").alias("user_id"),
        parity.alias("hotel_id"),
        F.format_string("%d-06-01", parity + 2016).alias("srch_ci"),
    )
    hotels = table("id bigint, country string", [(0, None), (1, None)])

    sketches = counts.guest_sketches(bookings, hotels)
    guests_by_level = dict(
        collect_rows(counts.roll_up_guests(sketches).select("area_level", "guests"))
    )
    single_hotel_bookings = bookings.withColumn("hotel_id", F.lit(0))
    ((_, *guest_counts),) = collect_rows(
        counts.returning_guests(single_hotel_bookings, 2016, 2017)
    )

    assert sketches.select(F.max(F.length("sketch"))).first()[0] < 70_000
    assert guests_by_level == pytest.approx(
        {"hotel": 300_000, "country": 500_000, "all": 500_000}, rel=0.05
    )
    assert guest_counts == pytest.approx(
        [300_000, 300_000, 100_000], abs=0.05 * 500_000
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "training_dir"])
def test_temperature_quantiles_are_observed_values_within_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sorted_readings_sql = """
        SELECT date_trunc('month', day)::DATE, (floor(lat / 10) * 10)::INT,
            list(avg_tmpr_c ORDER BY avg_tmpr_c)
        FROM (SELECT *, try_cast(wthr_date AS DATE) AS day FROM weather)
        WHERE day::TEXT = wthr_date AND isfinite(avg_tmpr_c) AND abs(lat) <= 90 AND abs(lng) <= 180
        GROUP BY ALL
    """
    readings_by_group = {
        tuple(key): values
        for *key, values in run_reference_sql(data_dir, sorted_readings_sql)
    }

    actual = collect_rows(approx_temperature_quantiles(spark, data_dir))

    assert len(actual) == len(readings_by_group)
    for month, lat_band, num_readings, *quantiles in actual:
        values, rank_error = readings_by_group[month, lat_band], 0.01 * num_readings + 1
        assert num_readings == len(values)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - rank_error
                <= probability * num_readings
                <= max_rank + rank_error
            )
