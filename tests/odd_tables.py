"""Small synthetic test tables that are far dirtier and more skewed than real data.

Wherever duplicate keys are allowed, a third of the rows share one hot key. All malformed text is intentional.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabwright import census

NAN, INF = math.nan, math.inf

# The last two sort differently by code point than by UTF-16 code unit.
NON_ASCII = ["\xe9", "e" + chr(0x301), chr(0xFF5E), chr(0x1F600)]
TEXTS = ["a", "a", "b", "b", "A", " a", "", "?", " ?", None, "it's", "1=a", *NON_ASCII]
NUMBERS = [0, 0, 1, 9, 16, 17, 40, 40, 40, 90, 91, 99, 100, -1, -7, 123456, None]
CLEAN_LABELS = ["<=50K", "<=50K", ">50K"]
PADDED_LABELS = [">50K.", " <=50K. ", "\t>50K..", "\xa0<=50K" + chr(0x3000), ". >50K"]
RAW_LABELS = [*CLEAN_LABELS * 4, *PADDED_LABELS, ">50k", "", "?", None]
SPLITS = [*["train"] * 6, "test", "test", "test", "Train", ""]
MODEL_NAMES = ["global", "global", "capital_logit", "time_linear", "Global"]

_RAW_FIELDS = [
    (column.name, pa.int64() if column.dtype == "bigint" else pa.string())
    for column in census.TABLE_SPEC.columns
]
_ID = pa.int64()
_TEXT = pa.string()
_REAL = pa.float64()
_TIME = pa.timestamp("us")
_ENCODED_FIELDS = [(feature, _REAL) for feature in census.MODEL_FEATURES]
_CONDITIONS = pa.list_(
    pa.struct([("feature", _TEXT), ("above", _REAL), ("up_to", _REAL)])
)
SCHEMAS = {
    "source_lines": [("line_id", _ID), ("batch_id", _ID), ("raw_line", _TEXT)],
    "census_features": [("row_id", _ID), ("batch_id", _ID), *_RAW_FIELDS],
    "census_targets": [("row_id", _ID), ("income", _TEXT)],
    "census_feed": [
        ("message_id", _ID),
        ("row_id", _ID),
        ("sent_at", _TIME),
        *_RAW_FIELDS,
        ("income", pa.list_(_TEXT)),
    ],
    "split_records": [
        ("row_id", _ID),
        ("split", _TEXT),
        *_RAW_FIELDS,
        ("income", _TEXT),
    ],
    "model_inputs": [
        ("row_id", _ID),
        ("split", _TEXT),
        *_ENCODED_FIELDS,
        ("income", _TEXT),
    ],
    "release_models": [
        ("model_id", _ID),
        ("release_id", _ID),
        ("model_name", _TEXT),
        ("features", pa.list_(_TEXT)),
    ],
    "release_terms": [
        ("term_id", _ID),
        ("model_id", _ID),
        ("tree_no", pa.int32()),
        ("feature", _TEXT),
        ("weight", _REAL),
        ("conditions", _CONDITIONS),
    ],
    "model_terms": [
        ("term_id", _ID),
        ("model_name", _TEXT),
        ("tree_no", pa.int32()),
        ("feature", _TEXT),
        ("weight", _REAL),
        ("conditions", _CONDITIONS),
    ],
    "prediction_log": [
        ("run_id", _ID),
        ("model_name", _TEXT),
        ("row_id", _ID),
        ("predicted", _TEXT),
        ("score", _REAL),
        ("scored_at", _TIME),
    ],
    "metric_reports": [
        ("report_id", _ID),
        ("run_id", _ID),
        ("written_at", _TIME),
        ("body", _TEXT),
    ],
}


def write_rows(path, table_name, rows):
    """Write tuples as one Parquet file with the schema of the named table."""
    schema = pa.schema(SCHEMAS[table_name])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


def write_folder(data_dir, tables):
    """Write every table to a data directory as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(f"{data_dir}/{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def generate_edge_case_tables(seed=7, n=240):
    """Generate rows for the nine edge-case tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def choose_skewed(hot_value, other_value):
        return hot_value if rng.random() < 1 / 3 else other_value

    def generate_record():
        return tuple(
            choice(TEXTS if column.dtype == "string" else NUMBERS)
            for column in census.TABLE_SPEC.columns
        )

    record_pool = [generate_record() for _ in range(n // 2)]
    valid_record = tuple(
        "a" if column.dtype == "string" else column.at_most or 5
        for column in census.TABLE_SPEC.columns
    )

    def sample_record():
        values = choose_skewed(valid_record, choice(record_pool))
        return tuple(choice([None, "?"]) if value == "?" else value for value in values)

    def generate_csv_line():
        text = ",".join(
            "" if value is None else str(value)
            for value in (*sample_record(), choice(RAW_LABELS))
        )
        malformed_lines = [
            None,
            "",
            text + "\r",
            text + "\r\r",
            text + ",",
            text[:9],
            "x" + text,
            "+1" + text,
            "9" * 18 + text,
        ]
        return choice(
            [text] * 12
            + malformed_lines
            + [text.replace(",", " , "), text + "\n", "\t" + text]
        )

    def generate_timestamp():
        return datetime(2025, 1, 1) + timedelta(
            days=rng.randrange(16), microseconds=choice([0, 0, 0, 1, -1])
        )

    def generate_feature_value():
        return (
            choice([None, NAN, -INF, INF])
            if rng.random() < 0.01
            else choice([-1.0, -0.0, 0.0, 0.5, 1.0, 2.0, 3.25])
        )

    def generate_score(run_id):
        if run_id == 2:
            return 0.1
        if run_id < 6 and rng.random() < 0.1:
            return choice([None, NAN, INF])
        return choice([0.0, -0.0, 0.25, 0.5, 0.5, 1.0, -3.0, 7.5, rng.random()])

    row_ids = [2**40 + 3 * i for i in range(n - 1)] + [-5]
    rng.shuffle(row_ids)
    label_arrays = [[label] for label in RAW_LABELS] + [[], None, [">50K", "checked"]]
    feed_rows = [
        (
            i,
            choose_skewed(row_ids[0], choice(row_ids[:40] + [1, 2, 3])),
            generate_timestamp(),
            *sample_record(),
            choice(label_arrays),
        )
        for i in range(n)
    ]
    prediction_rows = [
        (
            run_id := choose_skewed(1, rng.randrange(2, 14)),
            choice(MODEL_NAMES),
            choose_skewed(row_ids[0], choice(row_ids[:40] + [1, 99])),
            choice([*CLEAN_LABELS * 4, None, "1", ">50K."]),
            generate_score(run_id),
            generate_timestamp(),
        )
        for _ in range(3 * n)
    ]
    return {
        "source_lines": [
            (i, choose_skewed(1, rng.randrange(9)), generate_csv_line())
            for i in range(n)
        ],
        "census_features": [
            (i, choose_skewed(1, rng.randrange(n // 4)), *sample_record())
            for i in row_ids
        ],
        "census_targets": [(row_ids[0], ">50K")]
        + [(i, choice(RAW_LABELS)) for i in row_ids[1:-9] + [1, 4]],
        "census_feed": rng.sample(feed_rows + feed_rows[:30], n + 30),
        "split_records": [
            (i, choice(SPLITS), *sample_record(), choice([*CLEAN_LABELS, "junk"]))
            for i in range(n)
        ]
        + [
            (
                n,
                "test",
                *("new" if isinstance(value, str) else value for value in valid_record),
                ">50K",
            )
        ],
        "model_inputs": [
            (
                i,
                choice(SPLITS),
                *(generate_feature_value() for _ in census.MODEL_FEATURES),
                choice([*CLEAN_LABELS * 3, "macro avg"]),
            )
            for i in range(n)
        ],
        "model_terms": _generate_model_terms(rng),
        "prediction_log": prediction_rows
        + prediction_rows[:40]
        + [(50, "work_binary", row_ids[0], ">50K", 0.9, generate_timestamp())],
        "metric_reports": [
            (
                i,
                choose_skewed(1, rng.randrange(12)),
                generate_timestamp(),
                _generate_report_body(rng),
            )
            for i in range(n // 2)
        ],
    }


def _generate_model_terms(rng):
    def generate_condition():
        return (
            rng.choice(census.MODEL_FEATURES[:8]),
            rng.choice([None, -1.0, 0.0]),
            rng.choice([None, 1.0, 2.0]),
        )

    leaves = [
        (
            "global",
            tree_no,
            None,
            rng.randrange(-16, 17) / 16,
            [generate_condition(), generate_condition()],
        )
        for tree_no in (1, 2, 5) * 7
    ]
    terms = [
        ("global", 0, None, -0.25, None),
        *leaves,
        leaves[0],
        ("global", 5, "education", 0.5, [generate_condition()]),
        ("time_linear", 0, None, 0.5, []),
        ("time_linear", 0, "age", -0.5, []),
        ("capital_logit", 0, "capital_gain", 400.0, None),
        ("never/applies: x", 1, None, 1.0, [("age", 50.0, None)]),
        ("unknown_feature", 0, "Age", 1.0, []),
        ("null_condition", 1, None, 1.0, [None]),
        ("nameless_condition", 1, None, 1.0, [(None, 0.0, 1.0)]),
        ("nan_weight", 0, None, NAN, []),
        ("infinite_bound", 1, None, 1.0, [("age", None, INF)]),
    ]
    return [(term_id, *term) for term_id, term in enumerate(terms)]


def _generate_report_body(rng):
    def generate_metric_value():
        return rng.choice(
            [
                0.75,
                0.7499,
                0.9,
                0.6,
                1,
                "0.8",
                " .76 ",
                "abc",
                "NaN",
                None,
                NAN,
                [0.9],
                True,
                {},
            ]
        )

    def generate_model_metrics():
        class_metrics = {
            key: generate_metric_value()
            for key in ("precision", "recall", "f1-score", "support", "Recall")
        }
        report = rng.choice(
            [{">50K": class_metrics, "accuracy": 0.5, "macro avg": {}}] * 3
            + [None, 3, [class_metrics]]
        )
        metrics = {
            "accuracy": generate_metric_value(),
            "f1_macro": generate_metric_value(),
            "roc_auc": generate_metric_value(),
            "classification_report": report,
        }
        return {key: value for key, value in metrics.items() if rng.random() < 0.9} | {
            "F1_MACRO": 1
        }

    metrics_by_model = {
        name: generate_model_metrics()
        for name in rng.sample([*MODEL_NAMES, "", "a.b"], 3)
    }
    body = json.dumps(metrics_by_model, indent=rng.choice([None, 2]))
    duplicate_key_body = body[:-1] + ', "twice": 3, "twice": {"f1_macro": 0.8}}'
    malformed_bodies = ["[]", f"[{body}]", body[:40], body + "x", '{"global": 1}']
    return rng.choice(
        [body] * 12 + [duplicate_key_body, None, "", "{}", *malformed_bodies]
    )
