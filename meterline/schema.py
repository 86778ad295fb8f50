"""Column names and table schemas shared by every job.

A reading is keyed by ``(meter_id, timestamp)``; timestamps are wall-clock
``timestamp_ntz`` values with no zone. Both stored tables are Parquet,
partitioned by the calendar ``day`` of ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["meter_id", "timestamp"]

# The 21 stored measures, in table order.
MEASURES = [
    "voltage_AB", "voltage_BC", "voltage_CA", "voltage_LL_avg",
    "voltage_AN", "voltage_BN", "voltage_CN", "voltage_LN_avg",
    "current_A", "current_B", "current_C", "current_avg",
    "power_A", "power_B", "power_C", "power_total",
    "power_factor", "energy_kWh", "energy_bt", "energy_cd", "energy_td",
]

# The four cumulative energy registers (the only columns a billing factor applies to).
ENERGY_REGISTERS = ["energy_kWh", "energy_bt", "energy_cd", "energy_td"]

# API item keys, as the utility API spells them, that feed a measure directly.
DIRECT_FIELDS = {
    "voltage_AB": "v_AD", "voltage_BC": "v_BD", "voltage_CA": "v_CD",
    "voltage_AN": "v_A", "voltage_BN": "v_B", "voltage_CN": "v_C",
    "current_A": "a_A", "current_B": "a_B", "current_C": "a_C",
    "power_A": "aP_A", "power_B": "aP_B", "power_C": "aP_C",
    "power_total": "aP_T",
    "energy_kWh": "importkwh", "energy_bt": "impbt", "energy_cd": "impcd", "energy_td": "imptd",
}

# Measures that are the mean of three phase fields.
PHASE_MEANS = {
    "voltage_LL_avg": ("v_AD", "v_BD", "v_CD"),
    "voltage_LN_avg": ("v_A", "v_B", "v_C"),
    "current_avg": ("a_A", "a_B", "a_C"),
    "power_factor": ("pF_A", "pF_B", "pF_C"),
}

# The 20 numeric item fields the jobs read, in API order.
NUMERIC_FIELDS = [
    "importkwh", "impbt", "impcd", "imptd",
    "a_A", "a_B", "a_C",
    "v_A", "v_B", "v_C", "v_AD", "v_BD", "v_CD",
    "pF_A", "pF_B", "pF_C",
    "aP_A", "aP_B", "aP_C", "aP_T",
]

# Every item key the jobs read: meter point, the two time texts and the numbers.
ITEM_FIELDS = ["mA_DIEMDO", "ngaygio", "gio"] + NUMERIC_FIELDS

# Items are declared as all-string structs: numbers arrive as JSON numbers or as
# text, so each field is read as text and converted afterwards.
ITEM_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in ITEM_FIELDS])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("meter_id", T.StringType(), True),
    T.StructField("request_day", T.DateType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
])

_MEASURE_FIELDS = [T.StructField(m, T.DoubleType(), True) for m in MEASURES]

# Column order of the raw (and older history) reading tables.
RAW_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True), T.StructField("meter_id", T.StringType(), True)]
    + _MEASURE_FIELDS
    + [T.StructField("timestamp", T.TimestampNTZType(), True),
       T.StructField("created_at", T.TimestampNTZType(), True)]
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

# Column order of the regular 30-minute (final) table.
FINAL_SCHEMA = T.StructType(
    [T.StructField("meter_id", T.StringType(), True),
     T.StructField("timestamp", T.TimestampNTZType(), True)]
    + _MEASURE_FIELDS
    + [T.StructField("Is_Interpolated", T.BooleanType(), True),
       T.StructField("created_at", T.TimestampNTZType(), True)]
)
FINAL_COLUMNS = FINAL_SCHEMA.fieldNames()

# Clean readings as the loader produces them, before audit columns.
READING_COLUMNS = ["meter_id", "timestamp"] + MEASURES

DAY = "day"


def with_day(schema: T.StructType) -> T.StructType:
    """The stored form of a table schema: the same columns plus the ``day`` partition."""
    return T.StructType(list(schema.fields) + [T.StructField(DAY, T.DateType(), True)])
