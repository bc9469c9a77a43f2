"""Test the physical plan properties that the jobs need to scale to large datasets."""

import re

import pytest
from staylens.registry import all_queries
from staylens.weather import messages

# Batch queries that run as a single plan from the input tables to the result.
SINGLE_PLAN_QUERIES = """
    hotel_idle_days booking_idle_gaps checkins_by_city checkins_rollup top_hotels_per_city
    hotel_nightly_occupancy hotel_vacancy_spells lead_time_percentiles hotel_source_reconciliation
    weather_quality_by_day weather_rolling_mean warm_spells weather_gap_fill temperature_season_fit
    booking_weather_loss_audit stay_mix_year_shift family_stay_mix_cube stay_temperature_trend
    checkin_weather_as_of stay_mix_by_temperature demand_temperature_correlation
    origin_destination_flows guest_overlapping_stays approx_returning_guests topic_offset_audit
    booking_pace guest_retention_cohorts sales_channel_report
""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_message_json_is_parsed_once_despite_downstream_filters(awkward, plan_of):
    valid_df = messages.decode_readings(awkward.read("weather_topic")).filter(
        "status = 'ok'"
    )
    assert plan_of(valid_df).count("from_json") == 1


@pytest.mark.parametrize(
    "name", ["stay_mix_year_shift", "approx_returning_guests", "stay_type_model"]
)
def test_year_filters_are_pushed_down(spark, awkward_dir, plan_of, name):
    plan = plan_of(all_queries()[name](spark, awkward_dir))
    assert re.search(r"PushedFilters: .*StringStartsWith\(srch_ci,2017\)", plan)
