"""Publishing rows as unkeyed topic messages.

Without a topic connector the messages land as text files, one message per line, which the file
stream source can replay; with one, ``fmt="kafka"`` and its options send them to a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(messages: DataFrame, destination: str, fmt: str = "text", options: dict[str, str] | None = None) -> None:
    """Write each row's ``value`` as one unkeyed message."""
    writer = messages.select("value").write
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if fmt == "text":
        writer.mode("errorifexists").text(destination)
    else:
        writer.format(fmt).option("topic", destination).save()
