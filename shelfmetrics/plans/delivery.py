"""Delivery of archived runs to a recipient's folder. Files are copied byte for byte on the executors."""

import hashlib
import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfmetrics.plans.archive import MANIFEST_FILENAME, Archive, ArchivedRun
from shelfmetrics.sources.file_copy import copy_folder
from shelfmetrics.sources.files import Folder, Location

log = logging.getLogger(__name__)


def _is_delivered(run: ArchivedRun, target_dir: Folder) -> bool:
    return (target_dir / MANIFEST_FILENAME).exists() and target_dir.read_text(
        MANIFEST_FILENAME
    ) == run.folder.read_text(MANIFEST_FILENAME)


def deliver(run: ArchivedRun, destination: Location) -> dict:
    """Atomically copy a run to ``destination`` and return the delivery report.

    The report's ``outcome`` is ``delivered`` or ``failed``. Either way the run stays in the archive
    and the watermark is unchanged, so a retry needs no new extract and loses no changes.
    """
    destination_dir = Folder(run.folder.spark, destination)
    details = {
        "run": run.name,
        "destination": str(destination_dir),
        "datasets": [entry.summary() for entry in run.entries],
    }
    try:
        if not _is_delivered(run, destination_dir / run.name):
            with destination_dir.staging() as staging_dir:
                copy_folder(run.folder, staging_dir / run.name)
                (staging_dir / run.name).move_to(destination_dir / run.name)
    except (OSError, PySparkException, Py4JJavaError) as error:
        log.error("delivery of %s failed: %s", run.name, error)
        return run.archive.report("delivery", "failed", error=str(error), **details)
    log.info("delivered %s to %s", run.name, destination_dir)
    return run.archive.report("delivery", "delivered", **details)


def deliver_pending(
    archive: Archive, state_key: str, destination: Location
) -> list[dict]:
    """Deliver a scope's pending runs to ``destination``, oldest first, and return the reports.

    Stops at the first failure so that the recipient never receives diffs out of order.
    Other scopes may share the archive, but their runs belong to other recipients and are skipped.
    """
    destination_path = str(Folder(archive.folder.spark, destination))
    receipts_dir = (
        archive.folder
        / "receipts"
        / hashlib.sha256(destination_path.encode()).hexdigest()[:16]
    )
    reports = []
    for run in archive.runs(except_for=set(receipts_dir.names())):
        if run.state_key == state_key:
            reports.append(deliver(run, destination_path))
            if reports[-1]["outcome"] == "failed":
                break
            receipts_dir.write_text(run.name, "")
    return reports
