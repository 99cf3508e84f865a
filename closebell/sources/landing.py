"""Read raw JSON exchange responses from a landing directory as the three feed tables."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell.sources import files
from closebell.sources.workspace import materialize

PAGES_PER_RUN = 10**9
TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss"
FILE_NAME_PATTERN = "/(.*?)(?:@([0-9]{3}))?[.]json$"


class LandingFolder:
    """A landing directory with one file per response, grouped by request timestamp::

        trade_feed/20260526T150000/0.json       page 0 of that run's price list
        trade_feed/20260526T150000/1@503.json   page 1, which returned HTTP 503
        sector_feed/20260526T150000/0.json      page 0 of the same run's index list
        company_feed/20260529T180000/ABC.json   the lookup for symbol ABC

    The status defaults to 200 if the file name omits it. Pages are zero-indexed, and a gap in the
    sequence is treated as a timed-out request. A missing last page cannot be detected, so failed
    requests should also write a file, even an empty one.

    Tasks read whole files without parsing them, so malformed content is reported by validation.
    An unexpected file name fails the job instead of being skipped. Directories for days before
    ``since`` are not scanned.
    """

    def __init__(self, spark: SparkSession, location: str, since: date | None = None):
        self.spark = spark
        self.location = location
        self.since = since

    def read(self, feed: str) -> DataFrame:
        """Read a feed's responses with the same columns as its Parquet table."""
        timestamp_expr = (
            f"""to_timestamp_ntz(split_part(path, '/', 1), "{TIMESTAMP_FORMAT}")"""
        )
        responses_df = self._files(feed).selectExpr(
            f"{_require_path_part(timestamp_expr)} AS asked_at",
            f"regexp_extract(path, '{FILE_NAME_PATTERN}', 1) AS stem",
            f"nvl(try_cast(regexp_extract(path, '{FILE_NAME_PATTERN}', 2) AS int), 200) AS http_status",
            "*",
        )
        if feed == "company_feed":
            key_exprs = [
                "xxhash64(path) AS request_id",
                "stem AS symbol",
                "asked_at AS fetched_at",
            ]
            return responses_df.selectExpr(*key_exprs, "http_status", "body")
        run_id_expr = (
            "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', asked_at)"
        )
        page_expr = _require_path_part("bigint(regexp_substr(stem, '^[0-9]{1,9}$'))")
        key_exprs = [
            f"{run_id_expr} * {PAGES_PER_RUN} + {page_expr} AS page_id",
            "asked_at AS run_at",
        ]
        return _reconcile_page_attempts(
            materialize(responses_df.selectExpr(*key_exprs, "http_status", "body"))
        )

    def _files(self, feed: str) -> DataFrame:
        """Read each file's ``body`` and its ``path`` relative to the feed directory."""
        feed_dir = posixpath.join(self.location, feed)
        if not files.exists(self.spark, feed_dir):
            raise FileNotFoundError(f"Nothing has landed at {feed_dir}")
        files_df = files.read_whole_files(
            self.spark, f"{feed_dir}/{_folder_glob_since(self.since)}/*.json"
        )
        return files_df.selectExpr(
            "substring_index(path, '/', -2) AS path", "text AS body"
        )


def _folder_glob_since(since: date | None) -> str:
    """Build a glob for directory names dated on or after ``since``, comparing digit by digit."""
    if since is None:
        return "*"
    day = since.isoformat().replace("-", "")
    later_prefixes = [f"{day[:i]}[^0-{digit}]" for i, digit in enumerate(day)]
    return "{" + ",".join([day, *later_prefixes]) + "}*"


def _reconcile_page_attempts(pages_df: DataFrame) -> DataFrame:
    """Drop failures that succeeded on retry and add a timeout row for each gap in page numbers."""
    succeeded_df = pages_df.filter("http_status = 200")
    failed_df = pages_df.filter("http_status != 200").join(
        succeeded_df.select("page_id"), "page_id", "anti"
    )
    later_pages_df = pages_df.filter(f"page_id % {PAGES_PER_RUN} != 0")
    expected_df = later_pages_df.selectExpr("page_id - 1 AS page_id", "run_at")
    missing_df = expected_df.join(pages_df.select("page_id"), "page_id", "anti")
    return succeeded_df.unionByName(failed_df).unionByName(
        missing_df, allowMissingColumns=True
    )


def _require_path_part(expr: str) -> str:
    return f"coalesce({expr}, raise_error(concat('Unexpected name of a landed file: ', path)))"
