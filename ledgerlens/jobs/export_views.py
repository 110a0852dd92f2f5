"""First batch job: build and export the relation views for the alert list and the roster."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.lists import union_account_lists
from ledgerlens.operators.relations import build_relation_links, build_view_rows
from ledgerlens.schema import LIST_NAMES, LISTED_PAYEE
from ledgerlens.session import map_concurrently
from ledgerlens.sources.csv_files import export_csv
from ledgerlens.sources.inputs import Inputs, Source, view_export_name
from ledgerlens.sources.storage import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ViewExport:
    """Exported rows, plus each list's output path and row counts before and after deduplication."""

    rows: DataFrame
    folders: dict[str, str]
    rows_before: dict[str, int]
    rows_after: dict[str, int]


def export_views(
    spark: SparkSession,
    ledger: Source,
    alerts: Source,
    roster: Source,
    output_dir: str,
    to_before: str = LISTED_PAYEE,
) -> ViewExport:
    """Write ``acct_alert_view_export`` and ``acct_predict_view_export`` to ``output_dir``.

    All inputs are validated before anything is written. Both lists share a single join, which is
    materialized and reused for the files and the return value. A rerun overwrites earlier exports.
    """
    inputs = Inputs(spark)
    transfers_df = inputs.ledger(ledger)
    lists_df = union_account_lists(inputs.alerts(alerts), inputs.roster(roster))
    links_df = build_relation_links(transfers_df, lists_df, to_before)
    views_df = materialize(build_view_rows(transfers_df, links_df, "copies"))
    output_paths, rows_before, rows_after = {}, {}, {}

    def export_view(name: str) -> None:
        view_df = views_df.filter(F.col("list_name") == name)
        metrics = Observation()
        before = F.expr("coalesce(sum(copies), 0) AS before")
        after = F.expr("count(*) AS after")
        observed_df = view_df.observe(metrics, before, after).drop(
            "list_name", "copies"
        )
        output_paths[name] = export_csv(
            observed_df, str(output_dir), view_export_name(name)
        )
        rows_before[name], rows_after[name] = counts = (
            metrics.get["before"],
            metrics.get["after"],
        )
        logger.info("%s view: %d rows, %d without repeated transfers", name, *counts)

    map_concurrently(spark, export_view, LIST_NAMES)
    return ViewExport(views_df.drop("copies"), output_paths, rows_before, rows_after)
