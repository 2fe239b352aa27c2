"""Explicit schemas of the raw tables. Reading with a fixed schema means a file
with a changed layout fails at the scan instead of feeding wrong columns on."""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RATINGS = _schema(
    ("user_id", L), ("film_id", L), ("rating", D), ("rated_at", TS), ("received_at", TS), ("channel", S)
)

GENRE_FLAGS = [f"flag_{j:02d}" for j in range(19)]

FILMS = _schema(
    ("film_id", L), ("title", S), ("released", S), ("video_released", S), ("url", S),
    *[(c, I) for c in GENRE_FLAGS],
)

GENRES = _schema(("genre_name", S), ("genre_code", I))

APPOINTMENTS = _schema(
    ("patient_id", L), ("appointment_id", L), ("gender", S), ("scheduled_day", S), ("appointment_day", S),
    ("age", I), ("neighbourhood", S), ("scholarship", I), ("hypertension", I), ("diabetes", I),
    ("alcoholism", I), ("handicap", I), ("sms_received", I), ("no_show", S),
)

TERRAIN_MEASURES = [
    "elevation", "aspect", "slope", "h_dist_hydrology", "v_dist_hydrology", "h_dist_roadways",
    "hillshade_9am", "hillshade_noon", "hillshade_3pm", "h_dist_fire_points",
]
WILDERNESS_FLAGS = [f"wilderness_{j}" for j in range(1, 5)]
SOIL_FLAGS = [f"soil_{j:02d}" for j in range(1, 41)]

COVER_READINGS = _schema(
    ("reading_id", L), *[(c, I) for c in TERRAIN_MEASURES], *[(c, I) for c in WILDERNESS_FLAGS],
    *[(c, I) for c in SOIL_FLAGS], ("cover_type", I),
)

# Connection counts and rates in file order (the 22 counts up to srv_count come first,
# then seven rates, two host counts and eight host rates).
CONNECTION_COUNTS_1 = [
    "src_bytes", "dst_bytes", "land", "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in",
    "num_compromised", "root_shell", "su_attempted", "num_root", "num_file_creations", "num_shells",
    "num_access_files", "num_outbound_cmds", "is_host_login", "is_guest_login", "count", "srv_count",
]
CONNECTION_RATES_1 = [
    "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate", "same_srv_rate", "diff_srv_rate",
    "srv_diff_host_rate",
]
CONNECTION_COUNTS_2 = ["dst_host_count", "dst_host_srv_count"]
CONNECTION_RATES_2 = [
    "dst_host_same_srv_rate", "dst_host_diff_srv_rate", "dst_host_same_src_port_rate",
    "dst_host_srv_diff_host_rate", "dst_host_serror_rate", "dst_host_srv_serror_rate", "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate",
]
CONNECTION_MEASURES = (
    ["duration"] + CONNECTION_COUNTS_1 + CONNECTION_RATES_1 + CONNECTION_COUNTS_2 + CONNECTION_RATES_2
)

CONNECTIONS = _schema(
    ("conn_id", L), ("started_at", TS), ("duration", L), ("protocol", S), ("service", S), ("flag", S),
    *[(c, L) for c in CONNECTION_COUNTS_1], *[(c, D) for c in CONNECTION_RATES_1],
    *[(c, L) for c in CONNECTION_COUNTS_2], *[(c, D) for c in CONNECTION_RATES_2], ("tag", S),
)

BASKETS = _schema(("basket_id", L), ("store_id", I), ("placed_at", TS), ("line", S))

SAMPLE_LINES = _schema(("sample_id", L), ("dataset", S), ("line", S))

def distinct_rows(df, columns):
    """The distinct rows of ``df`` over ``columns``. For tables whose rows that
    share an id are copies, this is one row per id; grouping on all the needed
    columns keeps the de-duplication a hash aggregate that is combined map-side
    (de-duplicating on the id alone would keep text columns with ``first`` and
    fall back to a sort-based aggregate), and reads only those columns."""
    return df.select(*columns).distinct()


RAW_TABLES = {
    "ratings": RATINGS,
    "films": FILMS,
    "genres": GENRES,
    "appointments": APPOINTMENTS,
    "cover_readings": COVER_READINGS,
    "connections": CONNECTIONS,
    "baskets": BASKETS,
    "svm_lines": SAMPLE_LINES,
}
