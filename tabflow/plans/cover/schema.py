"""Column names, table names and schemas for the forest-cover jobs."""

MEASUREMENT_COLUMNS = (
    "elevation",
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "horizontal_distance_to_fire_points",
)
CATEGORICAL_COLUMNS = ("wilderness_area", "soil_type")
FEATURE_COLUMNS = (*MEASUREMENT_COLUMNS, *CATEGORICAL_COLUMNS)
LABEL = "cover_type"

# Must match the field order of the rows in a batch payload.
VALUE_COLUMNS = (*FEATURE_COLUMNS, LABEL)

# Physically valid ranges: aspect in compass degrees, slope in degrees and hillshade as an 8-bit value.
VALID_RANGES = {
    "aspect": (0, 360),
    "slope": (0, None),
    "hillshade_9am": (0, 255),
    "hillshade_noon": (0, 255),
    "hillshade_3pm": (0, 255),
}
LABEL_RANGE = (0, 7)

# Columns to filter for outliers, in the order the filters are applied.
OUTLIER_COLUMNS = (
    "elevation",
    "slope",
    "horizontal_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "horizontal_distance_to_fire_points",
)


def _build_values_schema(measurement_type: str) -> str:
    column_types = (
        dict.fromkeys(MEASUREMENT_COLUMNS, measurement_type)
        | dict.fromkeys(CATEGORICAL_COLUMNS, "string")
        | {LABEL: "int"}
    )
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


FETCHES_SCHEMA = "fetch_id bigint, fetched_at timestamp, payload string"
SOURCE_SCHEMA = f"id bigint, {_build_values_schema('int')}, inserted_at timestamp"

RAW_TABLE = "cover_raw"
RAW_SCHEMA = f"{SOURCE_SCHEMA}, fetch_id bigint, batch_number bigint, position int"

CLEAN_TABLE = "cover_clean"
CLEAN_VALUES_SCHEMA = f"first_id bigint, {_build_values_schema('double')}"
CLEAN_SCHEMA = f"{CLEAN_VALUES_SCHEMA}, as_of_fetch_id bigint"

ACCEPTED_TABLE = "cover_accepted_fetches"
ACCEPTED_SCHEMA = "fetch_id bigint, batch_number bigint"

REJECTED_TABLE = "cover_rejected_fetches"

# The fetch-tracking tables come first, so truncating in this order never leaves them referencing deleted rows.
WORKING_TABLES = (ACCEPTED_TABLE, REJECTED_TABLE, RAW_TABLE, CLEAN_TABLE)

MODEL_NAME = "cover_type"
