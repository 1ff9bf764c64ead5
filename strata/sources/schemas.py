"""Declared schemas of the raw inputs.

Reading with a declared schema skips type inference (a full extra pass over
CSV input, and a source of silently wrong types), and pins the column order
the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Monthly customer credit records as landed (bronze input).
CREDIT_MONTHLY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("annual_income", T.StringType()),
        T.StructField("monthly_inhand_salary", T.DoubleType()),
        T.StructField("num_bank_accounts", T.IntegerType()),
        T.StructField("type_of_loan", T.StringType()),
        T.StructField("num_of_delayed_payment", T.StringType()),
        T.StructField("credit_utilization_ratio", T.DoubleType()),
        T.StructField("credit_history_age", T.StringType()),
        T.StructField("outstanding_debt", T.StringType()),
        T.StructField("payment_behaviour", T.StringType()),
        T.StructField("credit_score", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

# Wide pulse recordings: 2,000 samples at 125 Hz, one column per time step.
N_SAMPLES = 2000


def sample_column(i: int) -> str:
    """Name of the wide column holding time step ``i`` (``s0000`` ...)."""
    return f"s{i:04d}"


SAMPLE_COLUMNS = [sample_column(i) for i in range(N_SAMPLES)]

PPG_RECORDINGS = T.StructType(
    [T.StructField("recording_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in SAMPLE_COLUMNS]
    + [T.StructField("label", T.StringType())]
)

# A dump of a message topic: one row per delivered message.
TOPIC_MESSAGES = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Benchmark log lines, one measurement per line.
RUN_MEASUREMENTS = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("resource", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

DECLARED = {
    "credit_monthly": CREDIT_MONTHLY,
    "ppg_recordings": PPG_RECORDINGS,
    "raw_messages": TOPIC_MESSAGES,
    "result_messages": TOPIC_MESSAGES,
    "run_measurements": RUN_MEASUREMENTS,
}
