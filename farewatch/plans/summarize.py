"""Summarize the nested history into offers and export them as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farewatch.operators.offers import summarize_offers
from farewatch.sources.offer_csv import read_export, write_export


def export_offers(
    history: DataFrame, export_path: str, order_by: str = "snapshot_id"
) -> DataFrame:
    """Overwrite the CSV export with the offer summary and return the exported rows.

    The result is read back from the export, so previewing it does not recompute the summary.
    """
    write_export(summarize_offers(history, order_by), export_path)
    return read_export(history.sparkSession, export_path)
