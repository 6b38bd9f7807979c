"""Sub-matrix selection over matrices stored in coordinate form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import tables
from tessera.sources.tables import load_table

ROWS = (3, 4)
COLS = (1, 2)

SUBMATRIX_SELECT_SQL = f"""
SELECT DISTINCT matrix_id,
       CAST(list_position({list(ROWS)}, i) AS BIGINT) AS i,
       CAST(list_position({list(COLS)}, j) AS BIGINT) AS j,
       value
FROM matrix_cells
WHERE i IN {ROWS} AND j IN {COLS}
"""


def submatrix_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows 3 and 4, columns 1 and 2 of every stored matrix, renumbered from 1."""
    return tables.submatrix(load_table(spark, data_dir, "matrix_cells"), ROWS, COLS)
