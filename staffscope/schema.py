"""Column names, declared types and fixed vocabularies of the HR tables."""

from __future__ import annotations

from pyspark.sql import types as T

EMPLOYEES = "employees"
ATTRITION_LOG = "attrition_log"
ENGAGEMENT = "engagement"
PERFORMANCE = "performance"
RAW_CSV_LINES = "raw_csv_lines"

HR_TABLES = (EMPLOYEES, ATTRITION_LOG, ENGAGEMENT, PERFORMANCE)

# The eight engagement survey scores, each answered on a 1 to 5 scale.
SCORE_COLUMNS = [
    "manager_effectiveness", "psychological_safety", "recognition",
    "career_development", "senior_leadership_trust", "purpose_meaning",
    "wellbeing", "confidence_in_role_future",
]

# Performance ratings from worst to best.
RATING_ORDER = [
    "Unsatisfactory", "Below Expectations", "Meets Expectations",
    "High Performer", "Outstanding",
]

DEPARTED = "departed"
ACTIVE = "active"

# Labels of the two survey responder groups.
LOW_RESPONDER_LABEL = "Low/non-responder (<50%)"
REGULAR_RESPONDER_LABEL = "Regular responder"

# Strings that a CSV field may use for a missing value.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan",
    "-NaN", "-nan", "#N/A", "#NA", "<NA>", "#N/A N/A",
]


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EMPLOYEE_FIELDS = [
    ("employee_id", T.LongType()),
    ("full_name", T.StringType()),
    ("department", T.StringType()),
    ("legacy_entity_code", T.StringType()),
    ("role_level", T.IntegerType()),
    ("status", T.StringType()),
    ("hire_date", T.DateType()),
    ("exit_date", T.DateType()),
    ("tenure_months", T.IntegerType()),
    ("compa_ratio", T.DoubleType()),
    ("hipo_flag", T.BooleanType()),
    ("base_salary", T.DoubleType()),
    ("extracted_at", T.TimestampType()),
]

ATTRITION_FIELDS = [
    ("employee_id", T.LongType()),
    ("exit_date", T.DateType()),
    ("exit_type", T.StringType()),
    ("pathway", T.StringType()),
    ("regrettable_flag", T.BooleanType()),
    ("exit_reason", T.StringType()),
    ("logged_at", T.TimestampType()),
]

ENGAGEMENT_FIELDS = (
    [
        ("employee_id", T.LongType()),
        ("survey_date", T.DateType()),
        ("wave_number", T.IntegerType()),
        ("response_flag", T.BooleanType()),
    ]
    + [(c, T.DoubleType()) for c in SCORE_COLUMNS]
    + [
        ("comment", T.StringType()),
        ("recorded_at", T.TimestampType()),
        ("response_id", T.LongType()),
    ]
)

PERFORMANCE_FIELDS = [
    ("employee_id", T.LongType()),
    ("review_date", T.DateType()),
    ("performance_rating", T.StringType()),
    ("promotion_flag", T.BooleanType()),
    ("review_seq", T.LongType()),
]

RAW_CSV_FIELDS = [
    ("file_name", T.StringType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
]

SCHEMAS = {
    EMPLOYEES: _struct(EMPLOYEE_FIELDS),
    ATTRITION_LOG: _struct(ATTRITION_FIELDS),
    ENGAGEMENT: _struct(ENGAGEMENT_FIELDS),
    PERFORMANCE: _struct(PERFORMANCE_FIELDS),
    RAW_CSV_LINES: _struct(RAW_CSV_FIELDS),
}

# Columns carried by CSV drops: the stored tables without load metadata.
# Employee files may also carry extra columns (such as work_location),
# which are dropped when binding by name.
CSV_DROP_COLUMNS = {
    EMPLOYEES: [n for n, _ in EMPLOYEE_FIELDS if n != "extracted_at"],
    ATTRITION_LOG: [n for n, _ in ATTRITION_FIELDS if n != "logged_at"],
    ENGAGEMENT: [n for n, _ in ENGAGEMENT_FIELDS
                 if n not in ("comment", "recorded_at", "response_id")],
    PERFORMANCE: [n for n, _ in PERFORMANCE_FIELDS if n != "review_seq"],
}


def field_type(table: str, column: str) -> T.DataType:
    return SCHEMAS[table][column].dataType
