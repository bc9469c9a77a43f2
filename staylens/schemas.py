"""Explicit schemas for the inputs and the intermediate datasets passed between stages.

Each is a DDL string. Every field is nullable, and readers match fields by name.
"""

BOOKING = """
    id bigint, date_time string, site_name int, posa_continent int,
    user_location_country int, user_location_region int, user_location_city int,
    orig_destination_distance double, user_id int, is_mobile int, is_package int, channel int,
    srch_ci string, srch_co string, srch_adults_cnt int, srch_children_cnt int, srch_rm_cnt int,
    srch_destination_id int, srch_destination_type_id int, hotel_id bigint
"""
IDLE_DAYS = "clean_hotel_id bigint, idle_days bigint, checkin_count bigint"
CLEAN_PARTITION = "date_year int, date_month int"
CLEAN_BOOKING = f"{BOOKING}, {IDLE_DAYS}, {CLEAN_PARTITION}"
NARROW_BOOKING = """
    hotel_id bigint, user_id int, srch_ci string, srch_co string, srch_children_cnt int
"""

HOTEL = """
    id bigint, hotel_name string, country string, city string, address string,
    latitude double, longitude double
"""
HOTEL_LINE = "line_id bigint, raw_line string"

WEATHER = (
    "lng double, lat double, avg_tmpr_f double, avg_tmpr_c double, wthr_date string"
)
WEATHER_BY_DATE = "lng double, lat double, avg_tmpr_c double, wthr_date string"
WEATHER_AVERAGE = "weatherDate string, geoHash string, averageTemperature double"

TICK_LINE = "line_id bigint, received_at timestamp, raw_line string"

MESSAGE = """
    msg_offset bigint, msg_partition int, topic string, msg_time timestamp,
    msg_key binary, msg_value binary
"""
MESSAGE_ORDER = "msg_time timestamp, msg_partition int, msg_offset bigint"

HOTEL_WEATHER = f"""
    geoHash string, name string, country string, city string, address string, idPk bigint,
    weatherDate string, averageTemperature double, {MESSAGE_ORDER}
"""
BOOKING_WEATHER = f"""
    {NARROW_BOOKING}, weatherDate string, averageTemperature double,
    idPk bigint, name string, country string, city string, address string
"""

_STAY_COUNT_FIELDS = """
    erroneous_data_cnt bigint, short_stay_cnt bigint, standart_stay_cnt bigint,
    standart_extended_stay_cnt bigint, long_stay_cnt bigint,
    most_popular_stay_cnt bigint, most_popular_stay_type string
"""
INITIAL_STATE = f"group_hotel_id bigint, durationSum bigint, {_STAY_COUNT_FIELDS}"
STATE_BOOKING = f"group_hotel_id bigint, {_STAY_COUNT_FIELDS}, {NARROW_BOOKING}"
FINAL_STATE = """
    hotel_id bigint, erroneous_data bigint, short_stay bigint, standart_stay bigint,
    standart_extended_stay bigint, long_stay bigint, children_cnt bigint, with_children boolean,
    most_popular_stay_cnt_new bigint, most_popular_stay_type_new string
"""


def field_names(schema: str) -> list[str]:
    """Return the field names of a flat DDL schema, in order."""
    return [field.split()[0] for field in schema.split(",")]
