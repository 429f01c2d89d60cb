"""PII masking and erasure for the account and invoice change logs."""

import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.search import array_literal
from rowtide.functions.text import email_token, mask_phone
from rowtide.operators.change_feed import ChangeFeed, last_positions
from rowtide.sinks.table import Table
from rowtide.toolkit.parallel import run_concurrently
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.skew import skew_join

logger = logging.getLogger(__name__)

PERSONAL_COLUMNS = ("holder", "email", "phone")
_IMAGE_COLUMNS = ("before", "after")


class IncompleteErasureError(RuntimeError):
    """Raised when a redacted log still contains PII for a closed account."""


def mask_accounts(accounts: ChangeFeed, salt: str) -> DataFrame:
    """Return deduplicated changes with the holder dropped, email tokenized and phone masked."""

    def mask_image(image: Column) -> Column:
        masked = image.withField("email_token", email_token(image["email"], salt))
        masked = masked.withField("phone_masked", mask_phone(image["phone"]))
        return masked.dropFields(*PERSONAL_COLUMNS)

    return (
        accounts.changes()
        .withColumns({name: mask_image(F.col(name)) for name in _IMAGE_COLUMNS})
        .distinct()
    )


def erase_closed_accounts(
    accounts: ChangeFeed, invoices: DataFrame, account_copy: Table, invoice_copy: Table
) -> DataFrame:
    """Write copies of both logs with the PII of closed accounts erased, then verify them.

    Returns one row per closed account with its log row and erased note counts. The original logs
    and the copies' `stale_folders` still contain the PII and must be removed by their owner.
    """
    deletes = last_positions(accounts).where("is_deleted")
    closed_accounts = materialize(
        deletes.select("account_no", F.col("last_pos").alias("closed_pos"))
    )
    invoice_images_by_key = {f"{name}.account_no": [name] for name in _IMAGE_COLUMNS}
    redacted_accounts = _erase_fields(
        accounts.rows, closed_accounts, PERSONAL_COLUMNS, {"account_no": _IMAGE_COLUMNS}
    )
    redacted_invoices = _erase_fields(
        invoices, closed_accounts, ["note"], invoice_images_by_key
    )
    copies = run_concurrently(
        lambda: account_copy.replace(redacted_accounts),
        lambda: invoice_copy.replace(redacted_invoices),
    )
    verify_erased(closed_accounts, *copies)
    reference_counts = closed_accounts.join(
        _count_account_references(accounts.rows, invoices), "account_no"
    )
    return reference_counts.select(
        *closed_accounts.columns,
        "account_rows",
        "invoice_rows",
        F.col("notes").alias("notes_erased"),
    )


def list_superseded_copies(*copies: Table) -> DataFrame:
    """List each stale `folder` of the copies. Erasure is complete only once these are removed."""
    folders = [folder for copy in copies for folder in copy.stale_folders()]
    if folders:
        logger.warning(
            "earlier copies may still hold erased data: %s", ", ".join(folders)
        )
    folder_column = F.explode(array_literal(folders, "string")).alias("folder")
    return copies[0].spark.range(1, numPartitions=1).select(folder_column)


def verify_erased(
    closed_accounts: DataFrame, accounts: DataFrame, invoices: DataFrame
) -> None:
    """Raise `IncompleteErasureError` if either log still contains PII for a closed account."""
    accounts_with_pii = _count_account_references(accounts, invoices).where(
        "personal_images + notes > 0"
    )
    unerased_count = accounts_with_pii.join(
        closed_accounts, "account_no", "semi"
    ).count()
    if unerased_count:
        raise IncompleteErasureError(
            f"personal data remains for {unerased_count} closed accounts"
        )


def _erase_fields(
    log: DataFrame,
    closed_accounts: DataFrame,
    fields: Sequence[str],
    images_by_key: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Set `fields` to null in every row image of a closed account. A null image stays null.

    `images_by_key` maps each account key column to the image columns it applies to.
    """
    closed_flags = closed_accounts.select(
        F.col("account_no").alias("_owner"), F.lit(True).alias("_closed")
    )
    redacted = log
    for key_column, image_columns in images_by_key.items():
        account_key = F.col(key_column).alias("_owner")
        keyed_rows = redacted.select(*log.columns, account_key)
        redacted = skew_join(
            keyed_rows, closed_flags, ["_owner"], "left", like=log.select(account_key)
        )
        for image_column, field in product(image_columns, fields):
            retained_value = F.when(
                F.col("_closed").isNull(), F.col(image_column)[field]
            )
            redacted = redacted.withColumn(
                image_column, F.col(image_column).withField(field, retained_value)
            )
    return redacted.select(log.columns)


def _count_account_references(accounts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Count each account's rows in both logs, and its row images that contain PII."""
    account_no = F.col("account_no")

    def count_matching_images(predicate: Callable[[Column], Column]) -> Column:
        return sum(
            F.when(predicate(F.col(name)), 1).otherwise(0) for name in _IMAGE_COLUMNS
        )

    pii_image_count = count_matching_images(
        lambda image: F.coalesce(*[image[c] for c in PERSONAL_COLUMNS]).isNotNull()
    )
    note_count = count_matching_images(
        lambda image: (image["account_no"] == account_no) & image["note"].isNotNull()
    )
    referenced_account = F.explode(
        F.array_distinct(F.array("before.account_no", "after.account_no"))
    )
    account_refs = accounts.select(account_no, pii_image_count.alias("personal_images"))
    invoice_refs = invoices.withColumn("account_no", referenced_account).select(
        account_no, note_count.alias("notes")
    )
    return (
        account_refs.unionByName(invoice_refs, allowMissingColumns=True)
        .groupBy(account_no)
        .agg(
            F.count("personal_images").alias("account_rows"),
            F.count("notes").alias("invoice_rows"),
            F.zeroifnull(F.sum("personal_images")).alias("personal_images"),
            F.zeroifnull(F.sum("notes")).alias("notes"),
        )
    )
