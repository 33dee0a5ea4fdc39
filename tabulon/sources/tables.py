"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema skips inference, keeps ids 64-bit and makes a
file whose columns drifted fail at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TUMOR_MEASURES = [
    "radius", "texture", "perimeter", "area", "smoothness",
    "compactness", "concavity", "concave_points", "symmetry", "fractal_dimension",
]

# The 30 tumor measurement columns in table order: the mean block, the
# standard-error block, then the worst block.
TUMOR_COLUMNS = (
    [f"mean_{m}" for m in TUMOR_MEASURES]
    + [f"{m}_error" for m in TUMOR_MEASURES]
    + [f"worst_{m}" for m in TUMOR_MEASURES]
)

WHOLESALE_SPEND_COLUMNS = ["fresh", "milk", "grocery", "frozen", "detergents_paper", "delicassen"]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, D, I, S = T.LongType(), T.DoubleType(), T.IntegerType(), T.StringType()
TS, DT = T.TimestampNTZType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "movie_ratings": _schema(
        ("user_id", L), ("movie_id", L), ("rating", D), ("rated_at", TS), ("received_at", TS)
    ),
    "movies": _schema(("movie_id", L), ("title", S), ("genres", S)),
    "daily_bars": _schema(
        ("symbol", S), ("trade_date", DT), ("open", D), ("high", D), ("low", D), ("close", D),
        ("volume", L),
    ),
    "seller_totals": _schema(("company", S), ("person", S), ("amount", L)),
    "wholesale_spend": _schema(
        ("customer_id", L), ("channel", I), ("region", I),
        *[(c, I) for c in WHOLESALE_SPEND_COLUMNS],
    ),
    "tumor_scans": _schema(("scan_id", L), *[(c, D) for c in TUMOR_COLUMNS]),
    "house_listings": _schema(
        ("listing_id", L), ("avg_area_income", D), ("avg_area_house_age", D),
        ("avg_area_number_of_rooms", D), ("avg_area_number_of_bedrooms", D),
        ("area_population", D), ("price", D), ("address", S),
    ),
    "shopper_profiles": _schema(
        ("email", S), ("address", S), ("avatar", S), ("avg_session_length", D),
        ("time_on_app", D), ("time_on_website", D), ("length_of_membership", D),
        ("yearly_amount_spent", D),
    ),
    "passengers": _schema(
        ("passenger_id", L), ("survived", I), ("pclass", I), ("name", S), ("sex", S),
        ("age", D), ("sibsp", I), ("parch", I), ("ticket", S), ("fare", D), ("cabin", S),
        ("embarked", S),
    ),
    "ad_views": _schema(
        ("view_id", L), ("daily_time_spent_on_site", D), ("age", I), ("area_income", D),
        ("daily_internet_usage", D), ("ad_topic_line", S), ("city", S), ("male", I),
        ("country", S), ("viewed_at", TS), ("clicked_on_ad", I),
    ),
    "labeled_points": _schema(
        ("point_id", L), ("label", D), ("outcome", I), ("num_features", I),
        ("indices", T.ArrayType(I, True)), ("values", T.ArrayType(D, True)),
    ),
    "scan_csv_lines": _schema(("line_id", L), ("line", S)),
    "point_libsvm_lines": _schema(("line_id", L), ("line", S)),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
