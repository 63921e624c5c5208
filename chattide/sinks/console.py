"""Console sink that prints DataFrames of any size without truncation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of rows per partition fetched to the driver.
_PAGE_ROWS = 50_000


def print_rows(rows: DataFrame, title: str) -> None:
    """Print one line per row, sorted by all columns, with timestamps in UTC."""
    cells = [_format_cell(name, dtype) for name, dtype in rows.dtypes]
    partitioned = rows.repartitionByRange(rows.count() // _PAGE_ROWS + 1, *rows.columns)
    lines = partitioned.sortWithinPartitions(*rows.columns).select(
        F.concat_ws(" |", *cells)
    )
    print(f"{title}\n|{' |'.join(rows.columns)} |")
    for (line,) in lines.toLocalIterator(prefetchPartitions=True):
        print(f"|{line} |")


def _format_cell(name: str, kind: str) -> Column:
    value = F.col(name)
    if kind == "timestamp":
        value = F.timestamp_add(
            "SECOND", F.unix_seconds(name), F.expr("TIMESTAMP_NTZ'1970-01-01'")
        )
    escaped_value = F.regexp_replace(value.cast("string"), r"\R", r"\\n")
    return F.coalesce(escaped_value, F.lit("NULL"))
