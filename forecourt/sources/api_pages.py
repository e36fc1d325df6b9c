"""Reassemble the saved, paginated catalog API responses for each fetch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.functions.json_text import (
    deduplicate_map_keys,
    parse_object,
    quote_numbers,
)
from forecourt.operators.lookup import lookup_join
from forecourt.operators.ordering import with_running_sums
from forecourt.runtime import coalesce_if_tiny, repartition_small_input, stage

# The reason pagination stops at a page, or null if it continues.
_FETCH_OUTCOME_SQL = """
    CASE WHEN page != pages_read THEN 'missing page'
         WHEN http_status IN (400, 404) THEN 'not served'
         WHEN http_status != 200 THEN 'server error'
         WHEN NOT readable THEN 'unreadable page'
         WHEN n_records < page_size OR total IS NULL OR records_read >= total THEN 'complete'
         WHEN pages_read = pages_read_total THEN 'missing page'
    END AS ending
"""


@dataclass(frozen=True)
class ApiFetches:
    """Parsed API records and the outcome of each fetch.

    ``records``: fetch_id, page, record_no and the ``record`` map, for complete fetches only.

    ``outcomes``: fetch_id, last_page and the ``outcome`` at that page: complete, not served (status 400 or
    404), missing page, server error or unreadable page.
    """

    records: DataFrame
    outcomes: DataFrame


def read_api_pages(pages: DataFrame) -> ApiFetches:
    """Read each fetch from page 1 until a page is not full, has no total, reaches the total or fails."""
    document = parse_object(
        quote_numbers("body"),
        "data ARRAY<MAP<STRING,STRING>>, meta STRUCT<total STRING>",
    )
    parsed_pages = stage(
        repartition_small_input(pages.filter("page >= 1"))
        .withColumn("document", document)
        .selectExpr(
            "monotonically_increasing_id() AS saved_no",
            "fetch_id",
            "page",
            "page_size",
            "http_status",
            "document IS NOT NULL AS readable",
            "try_cast(document.meta.total AS DOUBLE) AS total",
            "coalesce(array_size(document.data), 0) AS n_records",
            "document.data AS records",
        )
    )
    sum_exprs = {"pages_read": "1", "records_read": "n_records"}
    # Deduplicate pages saved more than once, dropping their records first to avoid shuffling them.
    distinct_pages = (
        coalesce_if_tiny(parsed_pages)
        .drop("records")
        .dropDuplicates(["fetch_id", "page"])
    )
    running_totals = with_running_sums(
        distinct_pages, ["fetch_id"], ["page"], sum_exprs
    ).selectExpr("*", "records_read - n_records AS records_before")
    progress = coalesce_if_tiny(
        stage(
            running_totals.selectExpr(
                "saved_no", "fetch_id", "page", "records_before", _FETCH_OUTCOME_SQL
            )
        )
    )
    outcomes = (
        progress.filter("ending IS NOT NULL")
        .groupBy("fetch_id")
        .agg(expr("min(page) AS last_page"), expr("min_by(ending, page) AS outcome"))
    )
    valid_pages = lookup_join(
        progress,
        outcomes.filter("outcome = 'complete'"),
        ["fetch_id"],
        "inner",
        "page <= last_page",
    )
    offsets = valid_pages.select("saved_no", "records_before")
    records = (
        lookup_join(
            parsed_pages.select("saved_no", "fetch_id", "page", "records"),
            offsets,
            ["saved_no"],
            "inner",
        )
        .selectExpr(
            "fetch_id",
            "page",
            "records_before",
            "posexplode(records) AS (index, record)",
        )
        .withColumn("record", deduplicate_map_keys("record"))
        .selectExpr(
            "fetch_id", "page", "records_before + index + 1 AS record_no", "record"
        )
    )
    return ApiFetches(records, outcomes)
