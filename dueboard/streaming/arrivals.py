"""Signal that a report can start by joining export messages to their attachments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor
from pyspark.sql.streaming import StreamingQuery

from dueboard.functions.times import hours_interval, seconds_between
from dueboard.intake.attachments import is_spreadsheet
from dueboard.intake.selection import match_messages
from dueboard.layout import MESSAGE_KEY
from dueboard.rules import MAIL_RULES, MailRules
from dueboard.sources.mail import parse_attachment_listings, parse_message_listings
from dueboard.streaming.runner import start_stream

_ARRIVALS_SCHEMA = (
    "mailbox_id bigint, message_id string, received_utc timestamp_ntz, page_id bigint, "
    "attachment_name string, delay_seconds bigint"
)


@dataclass(frozen=True)
class ExportArrivals:
    """An append-only table of export messages joined to the listings of their spreadsheets."""

    spark: SparkSession
    path: str
    rules: MailRules = MAIL_RULES

    def start(
        self,
        message_pages: DataFrame,
        attachment_pages: DataFrame,
        mailboxes: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a stream-stream join of the pages. Either side may arrive arbitrarily late.

        A listing matches if it was fetched within the lookback period after the message was
        received. Both sides are pruned to a few columns and deduplicated before entering the join
        state, and Spark's file sink appends each match exactly once.
        """
        messages = (
            match_messages(parse_message_listings(message_pages), mailboxes, self.rules)
            .filter("has_attachments")
            .select(*MESSAGE_KEY, "received_utc")
            .dropna()
            .dropDuplicates()
        )
        spreadsheets = F.filter(
            "entries", lambda entry: is_spreadsheet(entry, self.rules)
        )
        attachment_name = explode(F.slice(spreadsheets["name"], 1, 1)).alias(
            "attachment_name"
        )
        listings = (
            parse_attachment_listings(attachment_pages)
            .select(*MESSAGE_KEY, "page_id", "fetched_utc", attachment_name)
            .dropDuplicates(["page_id"])
        )
        received_at = col("received_utc")
        lookback = hours_interval(24 * self.rules.days_back)
        within_lookback = col("fetched_utc").between(
            received_at, received_at + lookback
        )
        delay = floor(seconds_between(received_at, "fetched_utc")).cast("long")
        joined_df = messages.join(listings, list(MESSAGE_KEY)).filter(within_lookback)
        arrivals = joined_df.withColumn("delay_seconds", delay).drop("fetched_utc")
        writer = arrivals.writeStream.format("parquet").option(
            "path", f"{self.path}/arrivals"
        )
        return start_stream(
            self.spark, writer, f"{self.path}/arrivals_checkpoint", trigger_interval
        )

    def read(self) -> DataFrame:
        """Read the arrivals matched so far."""
        return self.spark.read.schema(_ARRIVALS_SCHEMA).parquet(f"{self.path}/arrivals")
