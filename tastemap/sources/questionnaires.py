"""Schema and JSON Lines reader for the labelled questionnaires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators.columns import cast_columns
from tastemap.operators.encoding import FeatureColumns
from tastemap.sources.files import read_json

# The questionnaire's key, label and feature columns.
KEY_COLUMN = "response_id"
LABEL_COLUMN = "affairs"
FEATURE_COLUMNS = FeatureColumns(
    categorical=("gender", "children"),
    numeric=(
        "age",
        "yearsmarried",
        "religiousness",
        "education",
        "occupation",
        "rating",
    ),
)

FIELD_TYPES = (
    {LABEL_COLUMN: "double"}
    | dict.fromkeys(FEATURE_COLUMNS.categorical, "string")
    | dict.fromkeys(FEATURE_COLUMNS.numeric, "double")
)


def read_questionnaires(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read records with typed key, label and feature columns. Missing or malformed values are null.

    One malformed value makes Spark infer a column as string, so numeric columns are cast afterwards.
    """
    records = read_json(spark, path, schema)
    missing_columns = [
        name for name in (KEY_COLUMN, *FIELD_TYPES) if name not in records.columns
    ]
    records = records.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )
    numeric_types = {KEY_COLUMN: "bigint"} | dict.fromkeys(
        (LABEL_COLUMN, *FEATURE_COLUMNS.numeric), "double"
    )
    return cast_columns(records, numeric_types)
