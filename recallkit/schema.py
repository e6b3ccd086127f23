"""Record layouts shared by readers, writers and transforms."""

from pyspark.sql import types as T

# The 17 record fields the curation code names, in the service's field order.
RECORD_FIELDS = (
    "recall_number", "event_id", "product_type", "classification", "status",
    "recalling_firm", "voluntary_mandated", "product_description",
    "reason_for_recall", "city", "state", "country", "distribution_pattern",
    "recall_initiation_date", "center_classification_date", "termination_date",
    "report_date",
)

# Further record fields the service sends that pass through untouched.
EXTRA_RECORD_FIELDS = (
    "code_info", "product_quantity", "address_1", "postal_code",
    "initial_firm_notification",
)

ALL_RECORD_FIELDS = RECORD_FIELDS + EXTRA_RECORD_FIELDS

# Columns the landing step adds to every record.
LANDING_FIELDS = ("batch_name", "landed_at")

DATE_FIELDS = (
    "recall_initiation_date", "center_classification_date", "termination_date",
    "report_date",
)

RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in ALL_RECORD_FIELDS]
)

LANDED_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [
        T.StructField("batch_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

# Envelope of one answer of the paged search service.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("results", T.StructType([
            T.StructField("skip", T.LongType(), True),
            T.StructField("limit", T.LongType(), True),
            T.StructField("total", T.LongType(), True),
        ]), True),
    ]), True),
    T.StructField("results", T.ArrayType(T.StringType()), True),
    T.StructField("error", T.StructType([
        T.StructField("code", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
    ]), True),
])

RESPONSES_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("crawl_id", T.LongType(), True),
    T.StructField("endpoint", T.StringType(), True),
    T.StructField("window_start", T.StringType(), True),
    T.StructField("window_end", T.StringType(), True),
    T.StructField("skip", T.IntegerType(), True),
    T.StructField("page_limit", T.IntegerType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

UPDATES_SCHEMA = T.StructType([
    T.StructField("version_id", T.LongType(), True),
    T.StructField("recall_number", T.StringType(), True),
    T.StructField("export_name", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("classification", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("recalling_firm", T.StringType(), True),
    T.StructField("reason_for_recall", T.StringType(), True),
    T.StructField("recall_initiation_date", T.StringType(), True),
    T.StructField("termination_date", T.StringType(), True),
    T.StructField("report_date", T.StringType(), True),
])

# Parser options under which only text that follows the JSON standard is JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

HIGH_RISK_CLASS = "Class I"
STANDARD_CLASSES = ("Class I", "Class II", "Class III")
