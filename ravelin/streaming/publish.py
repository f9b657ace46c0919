"""Publish channel posts to the message topic as they appear."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..operators.messages import encode_posts, only_channels


def start_publish(posts: DataFrame, checkpoint_dir: str, sink_format: str = "kafka",
                  sink_options: dict[str, str] | None = None,
                  sink_path: str | None = None, available_now: bool = True,
                  interval: str = "1 minute",
                  channels: list[str] | None = None) -> StreamingQuery:
    """Encode each new post and write ``post_id, value`` to the sink.

    With ``kafka`` only ``value`` is sent, without a key (the broker sink
    retries at least once); a file sink (``parquet``, ``json``) commits each
    batch through its own log and is exactly-once across restarts.
    ``channels`` publishes only posts of those channels.
    """
    records = encode_posts(only_channels(posts, channels))
    if sink_format == "kafka":
        records = records.select("value")
    writer = (records.writeStream.format(sink_format)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    for key, value in (sink_options or {}).items():
        writer = writer.option(key, value)
    if sink_path:
        writer = writer.option("path", sink_path)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    return writer.start()
