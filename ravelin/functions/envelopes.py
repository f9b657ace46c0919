"""JSON envelopes of the message topic: decode and encode as Column logic.

An envelope is ``{"channel", "sender_id", "message", "date"}`` with ``date``
as text like ``2026-02-03 10:49:01+00:00``.  Decoding uses Spark's VARIANT
parser, which rejects non-standard JSON (single quotes, NaN) and exposes the
JSON type of each field, so strings, numbers, arrays and objects are told
apart without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: ``date`` text layout; the offset is written as ``+00:00`` (``xxx``).
ENVELOPE_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

_INTEGRAL = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"
_SCALAR_TEXT = "('BOOLEAN', 'TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE')"
#: A number under the key "message", as an escaped pattern for SQL text.
_NUMBER = r'(?<!\\\\)"message"[ \\t\\r\\n]*:[ \\t\\r\\n]*(-?[0-9][-+0-9.eE]*)'


def _kind(field: str) -> str:
    return f"schema_of_variant(variant_get(_env, '$.{field}'))"


def with_decoded_envelope(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``valid, channel, sender_id, message, date`` decoded from ``value_col``.

    ``valid`` is true when the value is one standard JSON object whose
    ``message`` is a non-empty string, a number or a boolean (taken as its
    JSON text).  Unparsable text, non-objects, and a message that is missing,
    null, empty, an array or an object are not valid.  ``channel`` is kept
    only when it is a string, ``sender_id`` only when it is an integer and
    ``date`` is the parsed instant or null.  Of a repeated key the last value
    counts, as for most JSON readers; the session is set to allow that.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Inside an array with a known second element, text after the object shows up:
    # the array then does not parse, or the second element is another one.
    mark = f"md5(`{value_col}`)"
    whole = f"""try_parse_json(concat('[', `{value_col}`, ',"', {mark}, '"]'))"""
    env = (f"CASE WHEN variant_get({whole}, '$[1]', 'string') = {mark} "
           f"AND `{value_col}` RLIKE '^[ \\\\t\\\\r\\\\n]*[{{]' THEN variant_get({whole}, '$[0]') END")
    # A number's own text (1.50, 1e3) is looked up in the value; the parsed number tells
    # it from numbers of other keys that end alike.
    number = "to_json(variant_get(_env, '$.message'))"
    own_text = (f"""filter(regexp_extract_all(`{value_col}`, '{_NUMBER}', 1), """
                f"x -> try_cast(x AS DOUBLE) = try_cast({number} AS DOUBLE))")
    message = (
        f"CASE WHEN {_kind('message')} = 'STRING' "
        "THEN variant_get(_env, '$.message', 'string') "
        f"WHEN {_kind('message')} IN {_SCALAR_TEXT} "
        f"OR {_kind('message')} LIKE 'DECIMAL%' "
        f"THEN coalesce(get(reverse({own_text}), 0), {number}) END")
    return (df.withColumn("_env", F.expr(env))
            .withColumn("_message", F.expr(message))
            .withColumn("valid", F.coalesce(F.length("_message") > 0, F.lit(False)))
            .withColumn("channel", F.expr(
                f"CASE WHEN {_kind('channel')} = 'STRING' "
                "THEN variant_get(_env, '$.channel', 'string') END"))
            .withColumn("sender_id", F.expr(
                f"CASE WHEN {_kind('sender_id')} IN {_INTEGRAL} "
                "THEN variant_get(_env, '$.sender_id', 'bigint') END"))
            .withColumn("message", F.col("_message"))
            .withColumn("date", F.expr(
                f"try_to_timestamp(CASE WHEN {_kind('date')} = 'STRING' "
                f"THEN variant_get(_env, '$.date', 'string') END, '{ENVELOPE_DATE_FORMAT}xxx')"))
            .drop("_env", "_message"))


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss+00:00`` for an instant, whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.unix_seconds(ts)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86_400).cast("int"))
    clock = [F.lpad((F.floor(F.pmod(seconds, F.lit(86_400)) / n) % m).cast("string"), 2, "0")
             for n, m in ((3_600, 24), (60, 60), (1, 60))]
    return F.concat(day.cast("string"), F.lit(" "), F.concat_ws(":", *clock), F.lit("+00:00"))


def encode_envelope(channel: Column | str, sender_id: Column | str,
                    message: Column | str, posted_at: Column | str,
                    default_channel: str = "Unknown") -> Column:
    """JSON text with keys ``channel, sender_id, message, date`` in that order.

    A null channel becomes ``default_channel``; null sender or message are
    written as JSON null (never dropped); text is not ASCII-escaped.
    """
    cols = [F.col(c) if isinstance(c, str) else c
            for c in (channel, sender_id, message, posted_at)]
    body = F.struct(
        F.coalesce(cols[0], F.lit(default_channel)).alias("channel"),
        cols[1].cast("bigint").alias("sender_id"),
        cols[2].cast("string").alias("message"),
        utc_text(cols[3]).alias("date"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})
