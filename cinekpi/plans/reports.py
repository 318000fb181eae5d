"""The KPI report job: five KPI tables written together from one pass.

The catalogue is scanned once. That pass builds the extended decade-by-genre
rollup (mention measures plus per-row runtime measures), which is written to
the report's folder: it cuts the lineage, so each of the five KPIs reads a few
thousand stored rows instead of re-scanning and re-exploding the catalogue.

A report run is one version folder (see ``cinekpi.sources.storage``) holding
the rollup, the five KPI tables and, written last, a manifest of the tables and
their row counts. Only a version with a committed manifest is a report; a run
stopped part way is never read, and a rerun writes a complete new version.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from cinekpi.plans import kpis
from cinekpi.plans.rollup import extended_rollup
from cinekpi.sources.storage import COMMIT_MARKER, current_version, new_version_name

MANIFEST = "manifest"
MANIFEST_MARKER = f"{MANIFEST}/{COMMIT_MARKER}"

# The report's tables in the order they are written, each derived from the
# stored extended rollup with the default cuts.
REPORT_KPIS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "runtime_by_decade": kpis.runtime_by_decade_from_rollup,
    "genre_share": lambda r: kpis.genre_share_from_rollup(r, kpis.GENRE_SHARE_TOP),
    "genre_share_by_decade": lambda r: kpis.genre_share_by_decade_from_rollup(
        r, kpis.GENRE_SHARE_BY_DECADE_TOP
    ),
    "roi_by_genre": lambda r: kpis.roi_by_genre_from_rollup(r, kpis.ROI_BY_GENRE_TOP),
    "runtime_by_decade_genre": lambda r: kpis.runtime_by_decade_genre_from_rollup(
        r, kpis.RUNTIME_BY_DECADE_GENRE_TOP
    ),
}


def write_kpi_report(spark: SparkSession, catalogue: DataFrame, root: str) -> DataFrame:
    """Compute and write the five KPI tables; return the committed manifest.

    The manifest has one row per table: ``kpi`` (the table name) and ``rows``
    (its row count as read back from storage).
    """
    name = new_version_name()
    version = f"{root.rstrip('/')}/{name}"
    rollup_path = f"{root.rstrip('/')}/rollups/{name}"  # beside the report, which holds its tables alone
    extended_rollup(catalogue).write.parquet(rollup_path)
    rollup = spark.read.parquet(rollup_path)

    def write_one(name: str) -> tuple[str, int]:
        path = f"{version}/{name}"
        REPORT_KPIS[name](rollup).write.parquet(path)
        return name, spark.read.parquet(path).count()

    # The five tables are independent small jobs over the stored rollup, so
    # they are submitted together and share the cluster.
    with ThreadPoolExecutor(max_workers=len(REPORT_KPIS)) as pool:
        written = list(pool.map(write_one, REPORT_KPIS))
    spark.createDataFrame(written, "kpi string, rows bigint").coalesce(1).write.parquet(
        f"{version}/{MANIFEST}"
    )
    return spark.read.parquet(f"{version}/{MANIFEST}")


def current_report(root: str) -> str | None:
    """Folder of the newest report whose manifest was committed."""
    return current_version(root, MANIFEST_MARKER)


def read_report_table(spark: SparkSession, root: str, kpi: str) -> DataFrame:
    """One table of the newest committed report (``manifest`` for the manifest)."""
    version = current_report(root)
    if version is None:
        raise FileNotFoundError(f"no committed report under {root}")
    return spark.read.parquet(f"{version}/{kpi}")
