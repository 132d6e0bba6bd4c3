"""Schemas, feature encoding and the four model specs for the census-income dataset."""

from tabwright.specs import ColumnSpec, EncodingSpec, ModelSpec, Route, TableSpec

# The 14 raw features with their types, nullability and valid ranges.
TABLE_SPEC = TableSpec(
    (
        ColumnSpec("age", "bigint", at_least=17, at_most=90),
        ColumnSpec("workclass", "string", nullable=True),
        ColumnSpec("fnlwgt", "bigint", above=0),
        ColumnSpec("education", "string"),
        ColumnSpec("education_num", "bigint", at_least=1, at_most=16),
        ColumnSpec("marital_status", "string"),
        ColumnSpec("occupation", "string", nullable=True),
        ColumnSpec("relationship", "string"),
        ColumnSpec("race", "string"),
        ColumnSpec("sex", "string"),
        ColumnSpec("capital_gain", "bigint", at_least=0),
        ColumnSpec("capital_loss", "bigint", at_least=0),
        ColumnSpec("hours_per_week", "bigint", at_least=1, at_most=99),
        ColumnSpec("native_country", "string", nullable=True),
    )
)

# Encoding for each feature. The sampling weight (fnlwgt) and education_num are not used.
ENCODING_SPEC = EncodingSpec(
    scaled=("age", "hours_per_week"),
    logged=("capital_gain", "capital_loss"),
    ordinal=(
        "workclass",
        "occupation",
        "marital_status",
        "relationship",
        "race",
        "sex",
        "native_country",
    ),
    target_encoded=("education",),
)
MODEL_FEATURES = tuple(ENCODING_SPEC.features)

# One global model trained on all encoded features, and three specialists trained on subsets.
GLOBAL_MODEL = ModelSpec("global", "boosted_trees", MODEL_FEATURES)
CAPITAL_LOGIT = ModelSpec("capital_logit", "logistic", ("capital_gain", "capital_loss"))
TIME_LINEAR = ModelSpec("time_linear", "ridge", ("age", "hours_per_week"))
WORK_BINARY = ModelSpec("work_binary", "logistic", ("workclass", "occupation"))
SPECIALIST_MODELS = (CAPITAL_LOGIT, TIME_LINEAR, WORK_BINARY)
MODELS = (GLOBAL_MODEL, *SPECIALIST_MODELS)

# Ridge margins are not log-odds, so these models report the raw margin as their score.
MARGIN_MODELS = tuple(model.name for model in MODELS if model.kind == "ridge")

# Routing rules in priority order. A specialist is only used if it performs at least as well as the global model.
# Age and hours are standardized (z-scores).
ROUTES = (
    Route(
        "capital_activity", CAPITAL_LOGIT.name, "capital_gain > 0 or capital_loss > 0"
    ),
    Route(
        "extreme_age_or_hours",
        TIME_LINEAR.name,
        "abs(age) > 3 or abs(hours_per_week) > 3",
    ),
    Route(
        "only_employment_familiar",
        WORK_BINARY.name,
        "least(workclass, occupation) >= 0 and least(marital_status, relationship, race, sex, native_country) < 0",
    ),
    Route("ordinary", GLOBAL_MODEL.name),
    Route("incomplete_record", TIME_LINEAR.name),
    Route("incomplete_record", WORK_BINARY.name),
    Route("incomplete_record", CAPITAL_LOGIT.name),
)

# Schemas of the tables that are also read as streams. Timestamps are timezone-naive UTC.
SOURCE_LINES_DDL = "line_id bigint, batch_id bigint, raw_line string"
FEED_DDL = f"message_id bigint, row_id bigint, sent_at timestamp_ntz, {TABLE_SPEC.ddl}, income array<string>"
MODEL_INPUTS_DDL = "row_id bigint, " + ", ".join(
    f"{name} double" for name in MODEL_FEATURES
)
PREDICTION_LOG_DDL = "run_id bigint, model_name string, row_id bigint, predicted string, score double, scored_at timestamp_ntz"
METRIC_REPORTS_DDL = (
    "report_id bigint, run_id bigint, written_at timestamp_ntz, body string"
)
