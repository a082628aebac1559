"""Maintain the stored tables: runs, territory names, the alert sheet and alert history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, floor, lit, pmod, when

from lullwatch.operators import merge
from lullwatch.operators.detector import DEFAULT_THRESHOLDS, Thresholds
from lullwatch.operators.health import sample_by_health, classify_territory_health
from lullwatch.operators.quality import with_rejection_reasons
from lullwatch.operators.replay import replay_alerts_at_cutoffs
from lullwatch.operators.stages import filter_by_territories
from lullwatch.plans.loading import (
    LENIENT_OPTIONS,
    Delivery,
    ExportRules,
    load_territory_lists,
)
from lullwatch.scale.joins import join_lookup, join_skewed
from lullwatch.scale.tuning import prevent_filter_pushdown
from lullwatch.schemas import RUN_COLUMNS
from lullwatch.sources.exports import EXPORT_SUFFIX
from lullwatch.sources.folders import decode_text_files, fetch_files, list_files
from lullwatch.sources.scratch import materialize
from lullwatch.sources.storage import join_path
from lullwatch.sources.tables import Table

# Id ranges are taken modulo this value, which caps the partition count for any set of ids.
_ID_RANGE_COUNT = 4_096


class CollectStore:
    """The stored collect table, deduplicated by run id.

    The table is partitioned by id range. New runs have nearby ids, so a merge reads and rewrites
    only a few partitions. Export files that were already merged are skipped.
    Each run is stored with the `merge_action` of the last merge that rewrote its partition.
    """

    def __init__(self, spark: SparkSession, folder: str, ids_per_range: int = 1 << 24):
        self.spark = spark
        self.folder = folder
        self.collects = Table(
            spark, join_path(folder, "collects"), partition_by="id_range"
        )
        self.without_id = Table(spark, join_path(folder, "without_id"))
        self._merged_files = Table(spark, join_path(folder, "merged_files"))
        self._id_range = pmod(floor(col("id") / ids_per_range), _ID_RANGE_COUNT).alias(
            "id_range"
        )

    def fill(self, runs: DataFrame) -> None:
        """Overwrite the table with the latest version of each run and reset the merged-file log."""
        runs = runs.select(*RUN_COLUMNS, lit(None).cast("string").alias("file_path"))
        if self._merged_files.exists():
            self._merged_files.replace(self._merged_files.read().limit(0))
        self.without_id.replace(runs.filter(col("id").isNull()))
        deduplicated = merge.merge_runs(runs, runs.limit(0), layout=self._id_range)
        self.collects.replace(
            deduplicated.select(*RUN_COLUMNS, self._id_range, "merge_action")
        )

    def merge_exports(
        self, exports_dir: str, options: ExportRules = LENIENT_OPTIONS
    ) -> DataFrame:
        """Upsert a directory of exports and return the table with each run's `merge_action`.

        Runs with a null id cannot be matched, so they are appended to `without_id` once per file,
        without deduplication. Files are marked as merged last, so an interrupted merge can be
        completed by retrying the same call.
        """
        files = list_files(self.spark, exports_dir, EXPORT_SUFFIX, recursive=False)
        new_files = files.join(
            self._merged_files.read(like=files), files.columns, "left_anti"
        )
        new_files = materialize(new_files, "new-exports")
        output_dir = join_path(self.folder, "exports")
        entries = options.entries(
            decode_text_files(fetch_files(exports_dir, new_files)), output_dir
        )
        delivery = Delivery(self.spark, output_dir).replace(entries)

        null_id_runs = delivery.rows().filter(col("id").isNull())
        saved_paths = (
            self.without_id.read(like=null_id_runs).select("file_path").distinct()
        )
        self.without_id.append(
            join_skewed(null_id_runs, saved_paths, "file_path", "left_anti")
        )
        changed_ranges = self._merge(delivery.rows().filter(col("id").isNotNull()))
        self._merged_files.append(
            new_files.join(delivery.malformed_files(), "file_path", "left_anti")
        )
        action = when(col("id_range").isin(changed_ranges), col("merge_action"))
        merged = self.collects.read().select(*RUN_COLUMNS, action.alias("merge_action"))
        return merged.fillna({"merge_action": "kept"})

    def _merge(self, runs: DataFrame) -> list[int]:
        """Upsert the runs and return the `id_range` partitions that changed."""

        def collect_id_ranges(df: DataFrame) -> list[int]:
            return df.agg(collect_set(self._id_range)).first()[0]

        incoming = runs.select(*RUN_COLUMNS, self._id_range)
        existing = self.collects.read(
            collect_id_ranges(incoming), incoming, incoming.select("id").distinct()
        )
        # Only a stored run's timestamp decides a conflict, so avoid shuffling its other columns.
        null_columns = {
            name: lit(None) for name in RUN_COLUMNS if name not in ("id", "updated_at")
        }
        existing = existing.withColumns(null_columns)
        changes = merge.merge_runs(existing, incoming).filter(
            col("merge_action") != "kept"
        )
        changes = materialize(changes, "changed-runs")
        changed_ranges = collect_id_ranges(changes)
        updated_ids = changes.filter(col("merge_action") == "updated").select("id")
        stored = self.collects.read(changed_ranges, incoming).withColumn(
            "merge_action", lit("kept")
        )
        unchanged = join_lookup(stored, updated_ids, "id", "left_anti")
        upserts = changes.select(*RUN_COLUMNS, self._id_range, "merge_action")
        upserts = upserts.hint("rebalance", "id_range")
        self.collects.replace_partitions(upserts.unionByName(unchanged), changed_ranges)
        return changed_ranges


class TerritoryStore:
    """The stored territory list, which holds one name per code after a merge."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.territories = Table(spark, join_path(folder, "territories"))

    def merge_lists(self, lists_dir: str) -> DataFrame:
        """Upsert a directory of territory lists and return each code's name and change status.

        Other stored columns, such as a town's inter-municipal body, are preserved, as are rows
        without a name. Those columns are null for new codes.
        """
        incoming = load_territory_lists(
            self.spark, lists_dir, join_path(self.folder, "lists")
        ).rows()
        stored = self.territories.read(like=incoming.drop("file_path"))
        merged = materialize(merge.merge_territories(stored, incoming), "territories")
        names = merged.select("code_commune", "nom_commune")
        updated = (
            stored.drop("nom_commune").distinct().join(names, "code_commune", "full")
        )
        self.territories.replace(updated.select(stored.columns))
        return merged


def update_alert_sheet(sheet: Table, candidates: DataFrame) -> DataFrame:
    """Merge today's candidates into the stored alert sheet and return the updated sheet."""
    return sheet.replace(merge.merge_alert_sheet(sheet.read(), candidates)).read()


def quarantine(raw: DataFrame, output_dir: str) -> tuple[Table, Table]:
    """Split raw records into an `accepted` table and a `quarantine` table with `reasons`."""
    validated = prevent_filter_pushdown(with_rejection_reasons(raw), "reasons")
    is_valid = col("reasons") == ""
    accepted, rejected = (
        Table(raw.sparkSession, join_path(output_dir, name))
        for name in ("accepted", "quarantine")
    )
    rejected.replace(validated.filter(~is_valid))
    accepted.replace(validated.filter(is_valid).drop("reasons"))
    return accepted, rejected


def backfill_alerts(
    runs: DataFrame,
    cutoffs: Sequence[date],
    output_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Rebuild only the given cutoff partitions of the alert history and return the full table."""
    history = Table(runs.sparkSession, output_dir, partition_by="cutoff")
    return history.replace_partitions(
        replay_alerts_at_cutoffs(runs, cutoffs, thresholds), cutoffs
    ).read()


def write_sample(
    runs: DataFrame, output_dir: str, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Write a sample of `territories`, stratified by health state, and all their `collects`."""
    spark = runs.sparkSession
    sample = sample_by_health(classify_territory_health(runs), fraction, seed)
    sample = Table(spark, join_path(output_dir, "territories")).replace(sample).read()
    Table(spark, join_path(output_dir, "collects")).replace(
        filter_by_territories(runs, sample)
    )
    return sample
