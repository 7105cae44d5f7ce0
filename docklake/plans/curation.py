"""The cleaning job, which rebuilds the curated table from the raw zone, and related curation jobs."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Row

from docklake.cleaning.feeds import BULK, LIVE, FeedCleaner, clean_feeds, deduplicate
from docklake.lake import Lake
from docklake.plans.merge import MERGE_KEY, date_pruning_filter
from docklake.quality.profiles import STAGES, stage_profiles
from docklake.session import materialize
from docklake.sinks.parquet import replace_table

log = logging.getLogger(__name__)


def build_curated(
    lake: Lake, stations: DataFrame, *, drop_repeats: bool = False
) -> list[Row]:
    """Clean both raw feeds, overwrite the curated table, and return the per-feed and combined profiles.

    ``drop_repeats`` deduplicates on station and timestamp. The profiles are computed from the written
    table, so the feeds are cleaned only once.
    """
    live = lake.live
    cleaned = clean_feeds(lake.history.read(), live.read(), materialize(stations))
    lake.curated.overwrite(
        deduplicate(cleaned) if drop_repeats else cleaned, live.files()
    )

    profiles = sorted(
        stage_profiles(lake.curated.read()).collect(),
        key=lambda row: STAGES.index(row.stage),
    )
    for profile in profiles:
        log.info(
            "Profile of %s: %s",
            lake.curated.path,
            ", ".join(f"{k}={v}" for k, v in profile.asDict().items()),
        )
    return profiles


def append_live_files(
    lake: Lake,
    stations: DataFrame,
    *,
    drop_repeats: bool = False,
    only: Collection[str] | None = None,
) -> set[str]:
    """Clean and append the raw live files that no rebuild or append has processed, limited to ``only`` if given.

    ``drop_repeats`` deduplicates on station and timestamp, also against stored live rows, with no lateness limit.
    Returns the names of the appended files.
    """
    live = lake.live

    def clean_files(file_names: set[str]) -> DataFrame:
        cleaned = LIVE.clean(live.read(only=file_names), stations)
        if not drop_repeats:
            return cleaned
        deduped = materialize(deduplicate(cleaned))
        return deduped.join(
            lake.curated.read_live()
            .filter(date_pruning_filter(deduped))
            .select(MERGE_KEY)
            .distinct(),
            MERGE_KEY,
            "anti",
        )

    files = live.files()
    return lake.curated.append_files(
        files if only is None else files.filter(files.file_name.isin([*only])),
        clean_files,
    )


def curate_bulk(lake: Lake, snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Overwrite the external bulk dataset's separate curated table, and read it back."""
    lake.curated_bulk.overwrite(BULK.clean(snapshots, stations))
    return lake.curated_bulk.read()


def quarantine(
    lake: Lake, cleaner: FeedCleaner, raw: DataFrame, stations: DataFrame
) -> DataFrame:
    """Overwrite a feed's quarantine table with its rejected rows, and read it back."""
    return replace_table(cleaner.rejects(raw, stations), lake.quarantine(cleaner.name))
