"""Structured Streaming versions of cleaning and running counts.

For each stream, ``start_*`` starts the query (continuous by default) and
returns its handle, ``current_*`` reads the current table, and ``stream_*``
processes everything landed so far (``availableNow``) and returns the
current table.

Files are picked up as they land in the source folder; the source's
checkpoint records which files each micro-batch took, so every file is
processed by exactly one batch, also across restarts.

Cleaning streams keep their table of counted rows in files, by tax year or month.
Each micro-batch adds its lines to the partitions they fall in and writes only those
anew; a record of finished batches makes every line count exactly once, whatever
stopped or ran again.  Readers get the table as it is stored.

Listing means and line counts keep their running aggregate in Spark's
checkpointed state store (small: one row per ZIP or per dataset) and publish it
whole after every batch.
"""

from hearth.streaming.jobs import (
    LINE_COUNTS_SCHEMA,
    ZIP_MEANS_SCHEMA,
    StreamLocation,
    current_clean_income,
    current_clean_listings,
    current_record_count_audit,
    current_zip_listing_means,
    income_stream_rejects,
    listing_stream_rejects,
    start_clean_income,
    start_clean_listings,
    start_record_count_audit,
    start_zip_listing_means,
    stream_clean_income,
    stream_clean_listings,
    stream_record_count_audit,
    stream_zip_listing_means,
)

__all__ = [
    "LINE_COUNTS_SCHEMA",
    "ZIP_MEANS_SCHEMA",
    "StreamLocation",
    "current_clean_income",
    "current_clean_listings",
    "current_record_count_audit",
    "current_zip_listing_means",
    "income_stream_rejects",
    "listing_stream_rejects",
    "start_clean_income",
    "start_clean_listings",
    "start_record_count_audit",
    "start_zip_listing_means",
    "stream_clean_income",
    "stream_clean_listings",
    "stream_record_count_audit",
    "stream_zip_listing_means",
]
