"""CSV export of the core table for spreadsheets and other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewledger.schemas import ENRICHED_VIDEOS
from viewledger.sources.tables import Table


def export_csv(core_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the export in `output_dir` with the enriched `core_df` and return it as read back.

    Each task writes its own UTF-8 file with a header, so there is no shuffle. Strings, numbers and
    timestamps round-trip losslessly, and nulls remain distinct from empty strings.
    """
    return Table(
        core_df.sparkSession, output_dir, ENRICHED_VIDEOS, file_format="csv"
    ).replace(core_df)
