"""Input readers and output path helpers shared across jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.change_feed import ChangeFeed
from rowtide.operators.run_control import CommandLog
from rowtide.sources.files import read_table, read_tables, stream_table
from rowtide.toolkit.parallel import repartition_small_scan
from rowtide.toolkit.scratch import new_scratch_path

logger = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, out: str | None) -> str:
    folder = out.rstrip("/") if out else new_scratch_path(spark, "job")
    logger.info("writing to %s", folder)
    return folder


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdc_records")


def read_records_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_raw_records(spark, data_dir))


def read_raw_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return stream_table(spark, data_dir, "cdc_records", **options)


def read_command_log(spark: SparkSession, data_dir: str) -> CommandLog:
    return CommandLog(*read_tables(spark, data_dir, "run_commands", "cdc_config"))


def read_invoice_feed(spark: SparkSession, data_dir: str) -> ChangeFeed:
    return ChangeFeed(read_table(spark, data_dir, "invoice_changes"), "invoice_id")


def read_account_feed(spark: SparkSession, data_dir: str) -> ChangeFeed:
    return ChangeFeed(read_table(spark, data_dir, "account_changes"), "account_no")


def read_invoice_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ChangeFeed]:
    """Return the invoice snapshot and the feed of subsequent changes."""
    return read_table(spark, data_dir, "invoices"), read_invoice_feed(spark, data_dir)
