"""Sources, listing seeds and the stored page of each seed.

Source sites are rows of ``site_profiles``; a new site is a new row. These
operators choose the sources of a run, expand them into listing URLs, and give
every listing URL its latest usable stored page.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow import schemas
from campusflow.functions.links import resolve_link

ALL = "all"


def select_sources(profiles: DataFrame, names: Iterable[str] | str | None = None) -> DataFrame:
    """Keep the profiles of a run.

    ``None`` or ``'all'`` keeps the enabled profiles; a list keeps the profiles
    named in it exactly (enabled or not). Unknown and repeated names have no
    effect and an empty list selects none.
    """
    if names is None or names == ALL:
        return profiles.where(F.coalesce(F.col("enabled"), F.lit(False)))
    wanted = sorted({n for n in names if n is not None})
    if not wanted:
        return profiles.where(F.lit(False))
    return profiles.where(F.col("source_name").isin(wanted))


def institution_records(sources: DataFrame) -> DataFrame:
    """One nine-field institution record per source, straight from its profile."""
    return sources.select("source_name", "source_order", *schemas.INSTITUTION_COLUMNS)


def seed_urls(sources: DataFrame, seeds: DataFrame) -> DataFrame:
    """Listing URLs of the sources, one per (source_name, seed_pos).

    A seed repeated under a new seed_id counts once. Should two seeds claim the
    same position, the one with a level, then the latest added, is used. The
    URL is the path resolved against the source's site root.
    """
    one_per_pos = (
        seeds.groupBy("source_name", "seed_pos")
        .agg(F.max_by(F.struct("path", "level"),
                      F.struct(F.col("level").isNotNull(), "added_at", "seed_id")).alias("s"))
        .select("source_name", "seed_pos", "s.path", "s.level")
    )
    joined = one_per_pos.join(sources.select("source_name", "source_order", "base_url"),
                              "source_name")
    return joined.select(
        "source_name",
        "source_order",
        "seed_pos",
        resolve_link(F.col("base_url"), F.col("path"))["url"].alias("url"),
        "level",
    )


def usable_fetches(pages: DataFrame) -> DataFrame:
    """Fetches that can serve as a listing page: status 200 with HTML."""
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


#: Where a row of a stored table is: its file and its number there.
ADDRESS = "struct(_metadata.file_path, _metadata.row_index) AS address"


def page_status(seed_list: DataFrame, pages: DataFrame) -> DataFrame:
    """Choose the latest usable fetch of every listing URL, or say why it has none.

    That is the status-200 fetch with HTML of exactly that URL with the greatest
    (fetched_at, fetch_id). status is 'ok', 'error' (fetched, but never usably) or
    'missing' (never fetched). ``address`` is where the fetch is stored; of copies
    delivered more than once, one is chosen. ``pages`` must be read from files.
    """
    usable = (F.col("http_status") == 200) & F.col("html").isNotNull()
    chosen = pages.select("url", F.when(usable, F.struct("fetched_at", "fetch_id", F.expr(ADDRESS))).alias("fetch")) \
        .groupBy("url").agg(F.max("fetch").alias("latest"), F.lit(True).alias("was_fetched"))
    status = (
        F.when(F.col("latest").isNotNull(), F.lit("ok"))
        .when(F.col("was_fetched"), F.lit("error"))
        .otherwise(F.lit("missing"))
    )
    return seed_list.join(chosen, "url", "left") \
        .select(*seed_list.columns, status.alias("status"), "latest.fetch_id", "latest.address")


def page_scan(seed_list: DataFrame, pages: DataFrame) -> DataFrame:
    """Give every listing URL its latest usable stored page, or say why it has none.

    The fetch is chosen by `page_status`, then its HTML is looked up by address. An address
    is unique, so no HTML is compared, grouped or sorted; the hint builds the lookup table
    from the seeds and lets the pages stream past it.
    """
    html = usable_fetches(pages).selectExpr(ADDRESS, "html")
    return page_status(seed_list, pages).hint("shuffle_hash").join(html, "address", "left") \
        .select(*seed_list.columns, "status", "fetch_id", "html")


def fetches_of_seeds(seed_list: DataFrame, pages: DataFrame) -> DataFrame:
    """Every distinct usable fetch of a seed URL, each treated as that seed's page."""
    usable = usable_fetches(pages).select("fetch_id", "url", "fetched_at", "html") \
        .dropDuplicates(["fetch_id"])
    return seed_list.join(usable, "url")


# --- SQL stating the results, used to test them ----------------------------------------------

SELECT_SOURCES_SQL = "SELECT source_name, source_order, university_id FROM site_profiles WHERE enabled"

INSTITUTION_RECORDS_SQL = (
    "SELECT source_name, source_order, " + ", ".join(schemas.INSTITUTION_COLUMNS)
    + " FROM site_profiles WHERE enabled")


def seed_urls_sql(enabled_only: bool = True) -> str:
    """Seed URLs of the (enabled) profiles; the seed paths are absolute, so the
    resolved URL is the site root followed by the path."""
    where = "WHERE p.enabled" if enabled_only else ""
    return f"""
SELECT s.source_name, p.source_order, s.seed_pos,
       CASE WHEN s.path LIKE '/%' AND s.path NOT LIKE '//%' THEN p.base_url || s.path END AS url,
       s.level
FROM (
  SELECT source_name, seed_pos, path, level FROM listing_seeds
  QUALIFY row_number() OVER (PARTITION BY source_name, seed_pos
                             ORDER BY (level IS NOT NULL) DESC, added_at DESC, seed_id DESC) = 1
) s JOIN site_profiles p USING (source_name) {where}
"""


SEED_URLS_SQL = seed_urls_sql()


def page_scan_sql(enabled_only: bool = True) -> str:
    return f"""
WITH seeds AS ({seed_urls_sql(enabled_only)}),
latest AS (
  SELECT url, fetch_id, html FROM crawled_pages WHERE http_status = 200 AND html IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
fetched AS (SELECT DISTINCT url FROM crawled_pages)
SELECT s.source_name, s.seed_pos, s.url, s.level,
       CASE WHEN l.fetch_id IS NOT NULL THEN 'ok' WHEN f.url IS NOT NULL THEN 'error'
            ELSE 'missing' END AS status,
       l.fetch_id, l.html
FROM seeds s LEFT JOIN latest l ON l.url = s.url LEFT JOIN fetched f ON f.url = s.url
"""


PAGE_SCAN_SQL = page_scan_sql()
