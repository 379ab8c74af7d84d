"""Declared schemas of every dataset.

Schemas are declared, never inferred: inference reads an account id such as
``001234567890`` as a number and drops its leading zeros.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)
"""Money as delivered: US dollars with six decimals; negative amounts are credits."""

MONEY_SUM = T.DecimalType(38, 6)
"""Money after summing: widened so that no total can overflow."""

BILLING_COLUMNS = ("event_id", "usage_date", "account_id", "service_name", "cost_usd", "ingestion_date")

BILLING_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("usage_date", T.DateType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("cost_usd", MONEY),
    T.StructField("ingestion_date", T.DateType()),
])

BILLING_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("org", T.StringType()),
    T.StructField("billing_owner", T.StringType()),
])

SERVICES = T.StructType([
    T.StructField("service_name", T.StringType()),
    T.StructField("service_category", T.StringType()),
    T.StructField("pricing_model", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

QUESTIONS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

CHUNK_VECTORS = T.StructType([
    T.StructField("chunk_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("usage_date", T.StringType()),
    T.StructField("total_cost_usd", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

LOG_DATA = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("similarity_score", T.DoubleType()),
    T.StructField("latency_seconds", T.DoubleType()),
])

RAG_LOG = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("data", LOG_DATA),
])

COST_EVENT_FIELDS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("cost", MONEY),
])
"""Fields of a message on the cost-events topic."""

SERVICE_DAY_FACT = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("usage_date", T.DateType()),
    T.StructField("total_cost_usd", MONEY_SUM),
])

ACCOUNT_DAY = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("usage_date", T.DateType()),
    T.StructField("total_cost_usd", MONEY_SUM),
])

PUBLISHED = T.StructType(ACCOUNT_DAY.fields + [
    T.StructField("data_complete", T.BooleanType()),
    T.StructField("published_at", T.TimestampType()),
])

TABLES = {
    "billing_events": BILLING_EVENTS,
    "billing_csv_lines": BILLING_CSV_LINES,
    "accounts": ACCOUNTS,
    "services": SERVICES,
    "cost_messages": MESSAGES,
    "cost_questions": QUESTIONS,
    "chunk_vectors": CHUNK_VECTORS,
    "rag_log": RAG_LOG,
}
