"""Debug sinks for inspecting the raw messages on the topic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightpulse.sources.messages import decode_as_text
from flightpulse.streaming.job import trigger


def stream_to_console(
    messages: DataFrame,
    checkpoint: str,
    every: timedelta | None = None,
    num_rows: int = 20,
) -> StreamingQuery:
    """Print the first ``num_rows`` messages of each batch without truncation."""
    writer = decode_as_text(messages).writeStream.trigger(**trigger(every))
    console_writer = writer.format("console").options(truncate=False, numRows=num_rows)
    return console_writer.start(checkpointLocation=checkpoint)


def stream_to_parquet(
    messages: DataFrame, checkpoint: str, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append the text of every message to a Parquet folder, exactly once."""
    writer = decode_as_text(messages).writeStream.trigger(**trigger(every))
    return writer.start(folder, format="parquet", checkpointLocation=checkpoint)
