"""Column names and types of the bank's customer records and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["RowNumber", "CustomerId"]
LABEL = "Exited"

# The 14 columns of a customer CSV export, in header order, with their types.
CSV_FIELDS = [
    ("RowNumber", T.LongType()),
    ("CustomerId", T.LongType()),
    ("Surname", T.StringType()),
    ("CreditScore", T.IntegerType()),
    ("Geography", T.StringType()),
    ("Gender", T.StringType()),
    ("Age", T.IntegerType()),
    ("Tenure", T.IntegerType()),
    ("Balance", T.DoubleType()),
    ("NumOfProducts", T.IntegerType()),
    ("HasCrCard", T.IntegerType()),
    ("IsActiveMember", T.IntegerType()),
    ("EstimatedSalary", T.DoubleType()),
    ("Exited", T.IntegerType()),
]
CSV_COLUMNS = [name for name, _ in CSV_FIELDS]
CSV_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CSV_FIELDS])
AMOUNT_COLUMNS = ["Balance", "EstimatedSalary"]

# Columns a landing adds to each record: where and when it arrived.
FILE_COLUMNS = ["source_file", "line_no", "extracted_at", "landed_at"]
LANDED_COLUMNS = CSV_COLUMNS + FILE_COLUMNS
LANDED_SCHEMA = T.StructType(
    list(CSV_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("extracted_at", T.TimestampType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

# Record order of landed rows: when the file landed, then the file, then the line.
RECORD_ORDER = ["landed_at", "source_file", "line_no"]

# Clean customer table: identifiers, attributes and label (no surname).
ATTRIBUTES = [
    "CreditScore",
    "Geography",
    "Gender",
    "Age",
    "Tenure",
    "Balance",
    "NumOfProducts",
    "HasCrCard",
    "IsActiveMember",
    "EstimatedSalary",
]
CLEAN_COLUMNS = KEY + ATTRIBUTES + [LABEL]

# Canonical spellings of the two categorical attributes.
GEOGRAPHY_LEVELS = ["France", "Germany", "Spain"]
GENDER_LEVELS = ["Female", "Male"]
CATEGORY_LEVELS = {"Geography": GEOGRAPHY_LEVELS, "Gender": GENDER_LEVELS}

# Attributes charted against churn.
CHARTED_ATTRIBUTES = ["Geography", "Gender", "HasCrCard", "IsActiveMember", "NumOfProducts", "Tenure"]

# Model input: the 18 feature columns in the order models read them.
FEATURE_COLUMNS = [
    "CreditScore",
    "Age",
    "Tenure",
    "Balance",
    "NumOfProducts",
    "HasCrCard",
    "IsActiveMember",
    "EstimatedSalary",
    "NewTenure",
    "NewCreditsScore",
    "NewAgeScore",
    "NewBalanceScore",
    "NewEstSalaryScore",
    "Geography_France",
    "Geography_Germany",
    "Geography_Spain",
    "Gender_Female",
    "Gender_Male",
]

# Equal-frequency bins: (source column, output column, number of bins).
QUANTILE_BINS = [
    ("CreditScore", "NewCreditsScore", 6),
    ("Age", "NewAgeScore", 8),
    ("EstimatedSalary", "NewEstSalaryScore", 10),
]
BALANCE_BANDS = 5

FEATURE_TABLE_COLUMNS = (
    KEY
    + [
        "CreditScore",
        "Age",
        "Tenure",
        "Balance",
        "NumOfProducts",
        "HasCrCard",
        "IsActiveMember",
        "EstimatedSalary",
        "Exited",
        "NewTenure",
        "NewCreditsScore",
        "NewAgeScore",
        "NewBalanceScore",
        "NewEstSalaryScore",
        "Geography_France",
        "Geography_Germany",
        "Geography_Spain",
        "Gender_Female",
        "Gender_Male",
    ]
)
TEST_TABLE_COLUMNS = [c for c in FEATURE_TABLE_COLUMNS if c != LABEL]
