"""Keep derived columns computed once when a filter follows them.

Catalyst pushes a filter below the projections it reads by substituting their
expressions into the condition. For a verdict built from parsed times and typed
amounts, that puts every regular expression and parse into the filter itself,
and the projections above it run them again: on the trip tables this made a
clean/quarantine split about ten times slower and grew the generated code past
the JVM's 64 KB method limit.

``evaluate_once`` passes the rows through a one-element generator. The rows and
columns are unchanged, but a later filter on its columns stays above it, so
each expression runs once per row. Filters on raw columns belong before it,
where they still reach the file scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed before any later filter."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
