"""Schemas and allowed values for the message and status feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import LongType, StringType, StructField, StructType

# Allowed values for the chat platform's categorical columns (case-sensitive).
KNOWN_STATUSES = ("sent", "delivered", "read", "failed", "deleted")
MESSAGE_TYPES = (
    "text",
    "interactive",
    "button",
    "image",
    "document",
    "audio",
    "hsm",
    "template",
    "video",
    "voice",
    "sticker",
    "contacts",
    "reaction",
)
AUTHOR_TYPES = ("OWNER", "USER", "STACK", "AUTOMATOR", "OPERATOR", "SYSTEM")
DIRECTIONS = ("inbound", "outbound")

MESSAGE_DOMAINS = {
    "message_type": MESSAGE_TYPES,
    "author_type": AUTHOR_TYPES,
    "direction": DIRECTIONS,
}


@dataclass(frozen=True)
class Feed:
    """Definition of a raw input feed. Numeric IDs are integers; all other columns are strings.

    Attributes:
        name: The spreadsheet tab that the feed is exported from.
        schema: The raw schema. All columns are nullable so that invalid rows still load.
        required: Columns that must be non-null in a valid record.
        essential: The minimum columns needed to track a row.
        join_key: The column used to join messages and statuses.
        times: String columns that hold timestamps. The first is the row's event time.
    """

    name: str
    schema: StructType
    required: tuple[str, ...]
    essential: tuple[str, ...]
    join_key: str
    times: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def integers(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == LongType()]

    @property
    def own_time(self) -> str:
        return self.times[0]

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"


MESSAGES = Feed(
    name="messages",
    schema=StructType(
        [
            StructField("id", LongType()),
            StructField("message_type", StringType()),
            StructField("masked_addressees", StringType()),
            StructField("masked_author", StringType()),
            StructField("content", StringType()),
            StructField("author_type", StringType()),
            StructField("direction", StringType()),
            StructField("external_id", StringType()),
            StructField("external_timestamp", StringType()),
            StructField("masked_from_addr", StringType()),
            StructField("is_deleted", StringType()),
            StructField("last_status", StringType()),
            StructField("last_status_timestamp", StringType()),
            StructField("rendered_content", StringType()),
            StructField("source_type", StringType()),
            StructField("uuid", StringType()),
            StructField("inserted_at", StringType()),
            StructField("updated_at", StringType()),
        ]
    ),
    required=(
        "id",
        "message_type",
        "author_type",
        "direction",
        "uuid",
        "inserted_at",
        "updated_at",
    ),
    essential=("id", "uuid", "inserted_at"),
    join_key="uuid",
    times=("inserted_at", "updated_at", "external_timestamp", "last_status_timestamp"),
)

STATUSES = Feed(
    name="statuses",
    schema=StructType(
        [
            StructField("id", LongType()),
            StructField("status", StringType()),
            StructField("timestamp", StringType()),
            StructField("uuid", StringType()),
            StructField("message_uuid", StringType()),
            StructField("message_id", LongType()),
            StructField("number_id", LongType()),
            StructField("inserted_at", StringType()),
            StructField("updated_at", StringType()),
        ]
    ),
    required=("id", "status", "timestamp", "uuid", "inserted_at", "updated_at"),
    essential=("message_uuid", "status", "timestamp"),
    join_key="message_uuid",
    times=("timestamp", "inserted_at", "updated_at"),
)

FEEDS = (MESSAGES, STATUSES)
