"""String expressions for formatting alerts and log lines, and for parsing and normalizing ids."""

from __future__ import annotations

import string
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlane.functions.time import format_utc_time
from sensorlane.schemas import AVERAGE_TEMPS

# Alert and log line templates. Consumers match on the exact wording, so it must not change.
READING_TEMPLATE = "SensorData{{id='{}', temperature={}, voltage={}}}"
RECEIVED_LINE = "received {}"
HASH_PREFIX_LINE = "# detected in {}"
VALID_SENSOR_LINE = "This is a valid sensor. {}"
ALERT_TEMPLATE = "Low voltage detected for sensor {}"
ALERT_LINE = "writing message to LOW_VOLTAGE_ALERT topic: {}"
AVERAGE_TEMPLATE = "{} for {}-{}"
AVERAGE_LINE = "Received average {} for id {} on {}"


def format_template(template: str, *values: Column) -> Column:
    """Build ``template.format(*values)`` as a concatenation, which is much cheaper per row than ``format_string``."""
    value_iter = iter(values)
    parts = []
    for literal, field, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if field is not None:
            parts.append(next(value_iter))
    return F.concat(*parts)


def format_double(number: Column) -> Column:
    """Format a double in its shortest round-trip form: ``20.0``, ``3.41``, ``4.0E-4``, ``1.0E7``, ``NaN``.

    A cast does this, except that Java before version 19 formats some very large and very small numbers with
    extra digits. Those are reformatted with the first of 15, 16 or 17 digits that round-trips.
    """
    text = number.cast("string")
    patterns = ("0.0" + "#" * (digits - 2) + "E0" for digits in (15, 16, 17))
    candidates = (
        F.call_function("format_number", number, F.lit(pattern)) for pattern in patterns
    )
    shortest = F.coalesce(
        *(
            F.when(candidate.cast("double") == number, candidate)
            for candidate in candidates
        ),
        text,
    )
    return F.when(
        F.abs(number).between(1e-3, 1e15) | (F.length(text) < 17), text
    ).otherwise(shortest)


def format_two_decimals(number: Column) -> Column:
    """Format a double in fixed-point notation with two decimals, rounding ``format_double`` half away from zero."""
    magnitude = F.abs(number)
    sign = F.when(number < 0, "-").otherwise("")

    def expand_exponent(text: Column) -> Column:
        n_int_digits = F.substring_index(text, "E", -1).try_cast("int") + 1
        digits = F.rpad(
            F.translate(F.substring_index(text, "E", 1), ".", ""), n_int_digits + 2, "0"
        )
        return F.concat(
            sign, F.left(digits, n_int_digits), F.lit("."), F.right(digits, F.lit(2))
        )

    # The single-element array binds the text to a lambda variable. Repeating the expression would generate a method
    # too large for the JVM to compile.
    large_text = F.transform(F.array(format_double(magnitude)), expand_exponent)[0]
    # Except near ties, rounding the double matches rounding its decimal digits and needs no formatter.
    hundredths = F.floor(magnitude * 100 + 0.5)
    decimals = F.overlay((hundredths % 100 + 100).cast("string"), F.lit("."), 1)
    rounded_text = F.concat(sign, F.floor(hundredths / 100).cast("string"), decimals)
    fast_path = F.when(
        magnitude.between(0.01, 1e9),
        F.when(F.abs(magnitude * 100 - hundredths) < 0.499, rounded_text),
    )
    is_large = magnitude.between(1e15, sys.float_info.max)
    return F.coalesce(
        fast_path,
        F.when(is_large, large_text).otherwise(F.format_string("%.2f", number)),
    )


def format_reading() -> Column:
    """Format a reading's ``id``, ``temperature`` and ``voltage`` for log lines."""
    return format_template(
        READING_TEMPLATE,
        F.col("id"),
        format_double(F.col("temperature")),
        format_double(F.col("voltage")),
    )


def format_alert() -> Column:
    """Format the alert for a reading, using the payload's ``id`` even if the message key differs."""
    return format_template(ALERT_TEMPLATE, F.col("id"))


def format_average_line() -> Column:
    """Format the log line for a decoded average message. A missing key or value is rendered as ``null``."""
    average = format_template(
        AVERAGE_TEMPLATE,
        format_two_decimals(F.col("average")),
        format_utc_time(F.col("start_ms")),
        format_utc_time(F.col("end_ms")),
    )
    value = F.when(F.col("average").isNull(), "null").otherwise(average)
    return format_template(
        AVERAGE_LINE, value, F.coalesce("msg_key", F.lit("null")), F.lit(AVERAGE_TEMPS)
    )


def lines(text: Column | str) -> Column:
    """Split text into lines on LF, CRLF or CR. A trailing line terminator does not add an empty line."""
    return F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n)?"), 1)


def loose_id(sensor_id: Column | str) -> Column:
    """Normalize an id by trimming spaces and lowercasing ASCII letters, to ignore manual entry differences."""
    return F.translate(
        F.trim(sensor_id), string.ascii_uppercase, string.ascii_lowercase
    )
