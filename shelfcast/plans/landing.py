"""Batch jobs that archive, parse and reconcile uploaded files."""

import logging
import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from shelfcast.config import DEFAULT_SETTINGS, Settings
from shelfcast.operators import landing
from shelfcast.operators.cleaning import parse_fields
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.operators.reconciliation import compare_files, count_findings_per_file
from shelfcast.schema import ENGLISH_HEADERS
from shelfcast.sources.scratch import checkpoint, materialize
from shelfcast.sources.tables import quarantine
from shelfcast.sources.uploads import RawArchive

log = logging.getLogger(__name__)


def route_files(
    lines: DataFrame, raw_path: str, headers: Mapping[str, str] = ENGLISH_HEADERS
) -> DataFrame:
    """Archive each upload in the raw partition for its kind, and return each file's kind and size.

    Archived files are never overwritten, and an identical re-upload is a no-op. A re-upload with
    different content is classified as "conflict", logged, and archived as "<name>#<fingerprint>"
    for `reconcile_uploads`.
    """
    archive = RawArchive(lines.sparkSession, raw_path)
    uploads = checkpoint(landing.classify_files(lines, headers))
    stored_fingerprints = (
        archive.read(*landing.FILE_KINDS)
        .join(materialize_lookup(uploads.select("file_name")), "file_name")
        .groupBy("file_name")
        .agg(landing.content_fingerprint().alias("stored"))
    )
    is_changed = col("stored") != col("fingerprint")
    files = checkpoint(
        uploads.join(stored_fingerprints, "file_name", "left").withColumns(
            {
                "kind": when(is_changed, landing.CONFLICT).otherwise(col("kind")),
                "stored_as": concat_ws(
                    "#", "file_name", when(is_changed, col("fingerprint"))
                ),
            }
        )
    )
    archived_conflicts = archive.read(landing.CONFLICT).select(
        col("file_name").alias("stored_as")
    )
    new_files = files.filter(col("stored").isNull() | is_changed).select(
        "file_name", "stored_as", "kind"
    )
    new_files = materialize_lookup(
        new_files.join(archived_conflicts.distinct(), "stored_as", "left_anti")
    )
    archive.add(
        lines.join(new_files, "file_name").withColumn("file_name", col("stored_as"))
    )
    if n_changed := files.filter(is_changed).count():
        log.warning(
            "%d changed uploads bear a stored file's name and were set aside", n_changed
        )
    return files.select("file_name", "kind", "n_lines", "n_bytes")


def reconcile_uploads(
    lines: DataFrame, root: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Archive the uploads in `root/raw`, then compare all archived history files with each other.

    Returns row counts per file and finding. Conflicting rows are written to `root/conflicts` for
    review, and malformed lines to `root/quarantine/compared`.
    """
    raw_path = posixpath.join(root, "raw")
    headers = settings.layout.headers
    route_files(lines, raw_path, headers)
    archived = RawArchive(lines.sparkSession, raw_path).read(
        *landing.FILE_KINDS, landing.CONFLICT
    )
    quarantine_path = posixpath.join(root, "quarantine", "compared")
    records = read_records(
        archived, landing.HISTORY_ANY_ORDER, quarantine_path, headers
    )
    compared = compare_files(materialize(parse_fields(records, settings.rules)))
    conflicting = compared.filter(col("finding") == "conflicting").drop(
        "finding", "malformed"
    )
    quarantine(conflicting, posixpath.join(root, "conflicts"), landing.LINE_KEY)
    return count_findings_per_file(
        landing.select_files_by_kind(archived, landing.HISTORY_ANY_ORDER, headers),
        compared,
    )


def read_records(
    lines: DataFrame,
    kind: str,
    quarantine_path: str,
    headers: Mapping[str, str] = ENGLISH_HEADERS,
) -> DataFrame:
    """Parse the files of one kind. Malformed lines are flagged and quarantined with their raw text."""
    records = landing.parse_files(lines, kind, headers)
    malformed = records.filter("malformed").select(*landing.LINE_KEY, "line_text")
    quarantine(malformed, quarantine_path, landing.LINE_KEY)
    return records.drop("line_text")
