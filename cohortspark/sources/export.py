"""CSV export to a fixed path, for tools that cannot read store manifests."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from cohortspark.errors import OutputInUseError
from cohortspark.files import Location, ManagedFolder
from cohortspark.sources.store import FORMAT_OPTIONS

PREVIOUS_EXPORTS_FOLDER = "_earlier"

_EXPORT_MARKER = "_EXPORT"


def export_csv(rows: DataFrame, path: str) -> str:
    """Write ``rows`` to ``path`` as CSV part files with headers and return its URI. Row order follows file name order.

    Files are written to a sibling staging folder and renamed into place, so a failed write leaves the previous
    export intact. The previous export is never deleted: it is archived in the sibling ``_earlier`` folder. If the
    path holds anything else, it is left untouched and ``OutputInUseError`` is raised.
    """
    spark = rows.sparkSession
    target = Location(spark, path)
    if target.children() and not (target / _EXPORT_MARKER).exists():
        raise OutputInUseError(
            f"{target.uri} holds something other than an earlier export."
        )
    parent, _, name = target.uri.rpartition("/")
    export_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    staging_folder = ManagedFolder(spark, f"{parent}/_draft-{export_id}")
    try:
        parts = staging_folder / "parts"
        rows.write.options(**FORMAT_OPTIONS["csv"]).csv(parts.uri)
        (parts / _EXPORT_MARKER).publish_text(export_id)
        if target.exists():
            archive_folder = Location(spark, f"{parent}/{PREVIOUS_EXPORTS_FOLDER}")
            archive_folder.make_folder()
            target.move_to(archive_folder / f"{name}-until-{export_id}")
        parts.move_to(target)
    finally:
        staging_folder.remove()
    return target.uri
