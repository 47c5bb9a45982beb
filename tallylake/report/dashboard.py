"""Refresh job for the dashboard's KPI cards."""

from pyspark.sql import DataFrame

from tallylake.plans.layers import Layers
from tallylake.report.grading import build_kpi_cards
from tallylake.report.measures import compute_view_measures
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.tables import KPI_CARDS


def refresh_cards(lake: Lakehouse, views: DataFrame, layers: Layers) -> DataFrame:
    """Evaluate all saved views in one run and publish their KPI cards for the report to read."""
    measures = compute_view_measures(
        views, layers.silver, layers.daily, layers.equity, layers.hot_accounts
    )
    with lake.transaction() as txn:
        return txn.replace(KPI_CARDS, build_kpi_cards(measures))
