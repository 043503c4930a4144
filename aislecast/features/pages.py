"""Features for daily web page visits, a secondary dataset with the same forecasting problem.

Page keys have the format ``name_site_access_agent``. The name itself may contain underscores.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislecast.functions.scalar import log_units, or_zero
from aislecast.operators.encoding import Codebook

KEY_PARTS = ["site", "access", "agent"]
# Counts for the most recent days often arrive late.
FORWARD_FILL_DAYS = 3


def with_key_parts(pages_df: DataFrame) -> DataFrame:
    """Parse the key into ``page_name``, ``site``, ``access`` and ``agent``; all are null if it has too few tokens."""
    tokens = F.split("page_key", "_")
    valid_tokens = F.when(F.size(tokens) > len(KEY_PARTS), tokens)
    key_cols = {
        name: F.element_at(valid_tokens, i - len(KEY_PARTS))
        for i, name in enumerate(KEY_PARTS)
    }
    name = F.array_join(F.slice(valid_tokens, 1, F.size(tokens) - len(KEY_PARTS)), " ")
    return pages_df.withColumns({"page_name": name, **key_cols})


def forward_fill_tail(visits: Column) -> Column:
    """Forward-fill null counts within the last ``FORWARD_FILL_DAYS`` days only."""
    head_size = F.greatest(F.size(visits) - FORWARD_FILL_DAYS, F.lit(0))
    tail = F.slice(visits, head_size + 1, FORWARD_FILL_DAYS)
    filled = F.array(
        *[
            F.coalesce(*[F.get(tail, i) for i in range(day, -1, -1)])
            for day in range(FORWARD_FILL_DAYS)
        ]
    )
    return F.concat(F.slice(visits, 1, head_size), F.slice(filled, 1, F.size(tail)))


def fill_missing_with_zero(visits: Column) -> Column:
    return F.transform(visits, or_zero)


def missing(visits: Column) -> Column:
    return F.transform(visits, lambda count: count.isNull().cast("int"))


def build_network_inputs(pages_df: DataFrame) -> tuple[DataFrame, int]:
    """Return all pages in the ``models.sequence`` input schema, and the number of one-hot key-part categories.

    The tail of each history is forward-filled.
    """
    parsed_df = with_key_parts(pages_df)
    codebook = Codebook(parsed_df, KEY_PARTS)
    category_indices, num_categories = codebook.one_hot(KEY_PARTS)
    history = F.transform(
        forward_fill_tail(F.col("visits")),
        lambda count: F.when(count.isNotNull(), log_units(count)),
    )
    empty_channels = F.array().cast("array<array<float>>")
    series_df = codebook.encode(parsed_df).select(
        "page_key",
        history.alias("history"),
        empty_channels.alias("context"),
        empty_channels.alias("planned"),
        F.array().cast("array<float>").alias("traits"),
        category_indices.alias("categories"),
        F.lit(1.0).alias("weight"),
    )
    return series_df, num_categories
