"""Flatten stored mail API responses into messages and attachments.

A page is *readable* if its body is a well-formed JSON object with a ``value`` array. Other pages
produce no rows and never fail a job; ``find_unreadable_pages`` reports them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    from_json,
    inline,
    length,
    lit,
    posexplode,
    struct,
    transform,
)

from dueboard.functions.columns import first_matching_name
from dueboard.functions.payloads import parse_json_object
from dueboard.functions.times import parse_utc
from dueboard.layout import MESSAGE_KEY
from dueboard.operators.ordered import top_n_per_group

# Type discriminator and response schemas of the mail API.
FILE_ATTACHMENT_TYPE = "#microsoft.graph.fileAttachment"
MESSAGE_PAGE_SCHEMA = """
    value array<struct<
        id: string, subject: string, receivedDateTime: string, hasAttachments: boolean,
        `from`: struct<emailAddress: struct<address: string>>>>
"""
ATTACHMENT_PAGE_SCHEMA = """
    value array<struct<
        `@odata.type`: string, name: string, contentBytes: string,
        `@microsoft.graph.downloadUrl`: string>>
"""
_GENERIC_PAGE_SCHEMA = "value array<struct<>>, error string"


def parse_message_listings(pages: DataFrame) -> DataFrame:
    """Explode readable pages into one row per entry that has an ID.

    Duplicates are kept. Supports streaming DataFrames.
    """
    entries = parse_json_object("body", MESSAGE_PAGE_SCHEMA)["value"]
    entry = col("entry")
    return (
        pages.select("*", posexplode(entries).alias("list_pos", "entry"))
        .filter(entry["id"].isNotNull())
        .select(
            "mailbox_id",
            entry["id"].alias("message_id"),
            "page_id",
            "fetched_utc",
            "list_pos",
            parse_utc(entry["receivedDateTime"]).alias("received_utc"),
            coalesce(entry["subject"], lit("")).alias("subject"),
            coalesce(entry["from"]["emailAddress"]["address"], lit("")).alias("sender"),
            coalesce(entry["hasAttachments"], lit(False)).alias("has_attachments"),
        )
    )


def read_messages(pages: DataFrame) -> DataFrame:
    """Deduplicate overlapping listings, keeping the latest record for each message."""
    latest_first = [desc("fetched_utc"), desc("page_id"), desc("list_pos")]
    return top_n_per_group(
        parse_message_listings(pages), MESSAGE_KEY, latest_first
    ).drop("fetched_utc", "list_pos")


def parse_attachment_listings(pages: DataFrame) -> DataFrame:
    """Replace each page's ``body`` with its parsed ``entries``, or null if it is unreadable.

    Supports streaming DataFrames.
    """

    def normalize_entry(entry: Column, list_pos: Column) -> Column:
        content_chars = coalesce(length(entry["contentBytes"]), lit(0))
        return struct(
            list_pos.alias("list_pos"),
            entry["@odata.type"].alias("attachment_type"),
            coalesce(entry["name"], lit("")).alias("name"),
            content_chars.cast("long").alias("content_chars"),
            entry["@microsoft.graph.downloadUrl"].alias("download_url"),
            entry["contentBytes"].alias("content_text"),
        )

    entries = parse_json_object("body", ATTACHMENT_PAGE_SCHEMA)["value"]
    return pages.withColumn("entries", transform(entries, normalize_entry)).drop("body")


def get_latest_attachments(listings: DataFrame) -> DataFrame:
    """Return one row per entry in each message's latest readable listing, with its ``page_id``.

    The base64 content is dropped before the shuffle, so anything derived from it must be added
    to the entries first.
    """
    pruned_entries = transform(
        "entries", lambda entry: entry.dropFields("content_text")
    )
    order_by = [col("entries").isNull(), desc("fetched_utc"), desc("page_id")]
    latest_df = top_n_per_group(
        listings.withColumn("entries", pruned_entries), MESSAGE_KEY, order_by
    )
    return latest_df.select(*MESSAGE_KEY, "page_id", inline("entries"))


def read_attachments(pages: DataFrame) -> DataFrame:
    """Return the attachments and list positions from each message's latest readable page."""
    return get_latest_attachments(parse_attachment_listings(pages)).drop("page_id")


def find_unreadable_pages(pages: DataFrame, source: str) -> DataFrame:
    """Return one row per failed or malformed page, with its raw body, reason and ``copies`` count."""
    response = col("reply")
    reason = first_matching_name(
        {
            "empty": col("body").isNull() | (col("body") == ""),
            "malformed": response.isNull(),
            "error_reply": response["error"].isNotNull(),
        },
        otherwise="no_list",
    )
    page = struct(
        "mailbox_id",
        "fetched_utc",
        reason.alias("reason"),
        from_json(response["error"], "code string")["code"].alias("error_code"),
        "body",
    )
    return (
        pages.withColumn("reply", parse_json_object("body", _GENERIC_PAGE_SCHEMA))
        .filter(response["value"].isNull())
        .groupBy("page_id")
        .agg(first(page).alias("page"), count("*").alias("copies"))
        .select(lit(source).alias("source"), "page_id", "page.*", "copies")
    )
