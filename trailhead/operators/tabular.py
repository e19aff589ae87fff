"""Binding positional rows of tabular query results to named columns.

A landed result page is ``{tables: [{name, columns: [{name, type}], rows: [[...]]}]}``. Only the first table is
read. Column order differs from page to page, so every cell is looked up by its column's position on that page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.functions import json as J


def read_query_tables(
    pages: DataFrame,
    required: Sequence[str],
    optional: Sequence[str] = (),
    page_col: str = "page",
) -> DataFrame:
    """One row per row of each page's first table, with ``row`` (its index) and one text column per name.

    A page that has rows but lacks a ``required`` column fails the job. A missing ``optional`` column, or a
    cell that is not a JSON string, reads as ``""``. Pages with no tables or no rows give no rows. The other
    columns of ``pages`` are kept.
    """
    # The page is parsed once and its first table kept as a column, so each lookup below reuses them.
    staged = pages.withColumn("_doc", J.parse_object(F.col(page_col)))
    staged = staged.withColumn("_first", F.try_element_at(J.jarr(F.col("_doc"), "tables"), F.lit(1)))
    names = F.transform(J.jarr(F.col("_first"), "columns"), lambda c: J.jstr(c, "name"))
    staged = staged.withColumn("_names", names).withColumn("_rows", J.jarr(F.col("_first"), "rows"))
    exploded = staged.select(
        *[F.col(c) for c in pages.columns if c != page_col and c != "_doc"],
        F.col("_names"),
        F.posexplode_outer("_rows").alias("row", "_cells"),
    ).where(F.col("row").isNotNull())
    cells = F.try_variant_get(F.col("_cells"), "$", "array<variant>")
    out = exploded.withColumn("_cells", cells).withColumn("row", F.col("row").cast("int"))
    cols = []
    for name in list(required) + [n for n in optional if n not in required]:
        idx = F.array_position(F.col("_names"), F.lit(name)).cast("int")
        cell = F.try_element_at(F.col("_cells"), F.nullif(idx, F.lit(0)))
        value = F.coalesce(J.as_str(cell), F.lit(""))
        if name in required:
            # Tied to the generated row, so the check can never run for a page that yields no rows.
            missing = (F.coalesce(idx, F.lit(0)) == 0) & F.col("row").isNotNull()
            value = F.when(
                missing, F.raise_error(F.lit(f"result page lacks required column {name}"))
            ).otherwise(value)
        cols.append(value.alias(name))
    keep = [c for c in out.columns if c not in ("_names", "_cells")]
    return out.select(*keep, *cols)
