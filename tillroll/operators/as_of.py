"""As-of (point-in-time) join of each row to the version in effect at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, rand, struct

from tillroll.operators.ordered import OrderedGroups, running_max


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    sequence_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the version with the highest ``sequence_col`` at or before the row's time.

    Both inputs must have ``join_keys`` and ``time_col``. A version with a null timestamp precedes
    all rows, and a null sequence has the lowest priority. Unmatched rows get nulls. Rows and
    versions are unioned into one timeline per key instead of being joined pairwise, so the cost
    per key is the sum of their counts rather than the product.

    Hot keys are detected from ``versions``, which should be cheap to scan, and from either ``df``
    or ``like``, an optional cheaper DataFrame with a similar distribution of keys and timestamps.
    """
    value_cols = [
        name
        for name in versions.columns
        if name not in (*join_keys, time_col, sequence_col)
    ]
    version_rows = versions.dropna(subset=list(join_keys)).select(
        *join_keys, time_col, struct(sequence_col, *value_cols).alias("_version")
    )
    # The random tiebreaker only affects how equal timestamps are split into slices, not the result.
    sort_cols = {"_is_row": isnull("_version"), "_tie": rand(seed=1)}

    def build_timeline(left_df: DataFrame) -> DataFrame:
        return left_df.unionByName(version_rows, allowMissingColumns=True).withColumns(
            sort_cols
        )

    proxy_timeline = build_timeline(
        (df if like is None else like).select(*join_keys, time_col)
    )
    joined = OrderedGroups.of(
        build_timeline(df), join_keys, [time_col, *sort_cols], like=proxy_timeline
    ).with_columns(_in_force=running_max("_version"))
    return joined.rows.where("_is_row").select(*df.columns, "_in_force.*")
