"""Selecting saved portal pages before extraction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewise.functions.codes import DEFAULT_PORTAL_YEARS, year_from_portal_url
from feewise.sources.html import page_blocks


def latest_pages(pages: DataFrame, report: str | None = None) -> DataFrame:
    """Pages of one report, keeping only the latest fetch of each url.

    The choice is made on the small ``(url, fetched_at, page_id)`` projection
    (greatest ``fetched_at``, then greatest ``page_id``), and the page bodies
    are then semi-joined to it, so the HTML itself is never shuffled by url.
    """
    if report is not None:
        pages = pages.filter(F.col("report") == report)
    latest = pages.groupBy("url").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    return pages.join(latest, "page_id", "left_semi")


def blocks_with_year(pages: DataFrame, portal_years: Mapping[int, int] = DEFAULT_PORTAL_YEARS) -> DataFrame:
    """Parsed blocks of the pages, tagged with the page's academic year and fetch time.

    The year is resolved before parsing (an unknown year fails the job) and
    carried through the parser, so no join follows it.
    """
    tagged = pages.select(
        "page_id",
        "html",
        "fetched_at",
        year_from_portal_url("url", portal_years).alias("academic_year_id"),
    )
    return page_blocks(tagged, carry=("academic_year_id", "fetched_at"))
