"""Schema definitions for input tables and streams, and default stream names."""

# Default names of the application's five streams.
RECEIVED_SENSOR_DATA = "received-sensor-data"
LOW_VOLTAGE_ALERT = "low-voltage-alert"
ALLOWED_SENSOR_IDS = "allowed-sensor-ids"
ALLOWED_SENSOR_IDS_KEYED = "allowed-sensor-ids-keyed"
AVERAGE_TEMPS = "average-temps"

# The columns that identify a message in a partitioned log.
LOG_POSITION = ("partition_no", "msg_offset")
DEFAULT_PARTITIONS = 12

# Message schemas for single-partition and multi-partition logs, respectively.
LOG_ENTRY = "msg_offset bigint, msg_ts timestamp, msg_key string, msg_value string"
MESSAGE = f"partition_no bigint, {LOG_ENTRY}"

LOADED_ID = f"{LOG_ENTRY}, file_id bigint, line_no bigint"
REJECTED_MESSAGE = f"{MESSAGE}, reason string"
READING = (
    "partition_no bigint, msg_offset bigint, msg_ts timestamp, msg_key string, "
    "id string, temperature double, voltage double"
)
WINDOW_SUMS = "msg_key string, start_ms bigint, end_ms bigint, temperature_sum double, n_readings bigint"
SPAN_SUMS = "msg_key string, first_start bigint, last_start bigint, temperature_sum double, n_readings bigint, msg_ts timestamp"
SUBMISSION = "submission_id bigint, sent_at timestamp, sensor_id string, temperature double, voltage double"
ID_FILE = "file_id bigint, file_name string, uploaded_at timestamp, file_text string"
COMMIT = "commit_id bigint, subscriber string, partition_no bigint, next_offset bigint, committed_at timestamp"
