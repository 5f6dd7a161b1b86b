"""How the chance to win a bid rises with its price."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = pa.schema(
    [("platform", pa.int32()), ("step", pa.int64()), ("from_price", pa.float64()), ("to_price", pa.float64()), ("bids", pa.int64()), ("wins", pa.int64())]
)


def pooled_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ordered by platform and price, neighbours pooled until each step wins more often than the one before.

    Shares are compared in whole numbers, so equal ones always meet. Only the steps of one platform are held: as
    their shares are rising fractions, n bids have at most about the 2/3 power of n of them.
    """
    platform, steps = None, []

    def table() -> pa.RecordBatch:
        rows = [(platform, number, *step) for number, step in enumerate(steps, 1)]
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), STEPS)], schema=STEPS)

    for batch in batches:
        for row_platform, low, high, bids, wins in zip(*(batch[name].to_pylist() for name in ("platform", "from_price", "to_price", "bids", "wins"))):
            if steps and row_platform != platform:
                yield table()
                steps = []
            platform = row_platform
            while steps and steps[-1][3] * bids >= wins * steps[-1][2]:
                low, _, more_bids, more_wins = steps.pop()
                bids, wins = bids + more_bids, wins + more_wins
            steps.append((low, high, bids, wins))
    if steps:
        yield table()


def bid_win_curve(events: DataFrame) -> DataFrame:
    """``adplatformproviderid, step, from_price, to_price, bids, wins, chance``: per ad platform, the rising steps
    that fit its bids best (least squares), each with the share of its bids that won.

    Bids are counted by price, then pooled within ranges of prices, which any number of tasks share. Pooled
    neighbours stay together in the whole curve, so a platform's last pass reads only what its ranges left.
    """
    bid = events.where("iseffective = 1 and isbilling = 1 and isbid = 1 and bidprice > 0 and not isnan(bidprice)")
    won = F.count_if(F.coalesce(F.col("iswin") == 1, F.lit(False)))
    priced = bid.groupBy(F.col("adplatformproviderid").alias("platform"), F.col("bidprice").alias("from_price")).agg(F.count("*").alias("bids"), won.alias("wins"))
    priced = priced.withColumn("to_price", F.col("from_price"))
    order = ["platform", "from_price"]
    schema = "platform int, step bigint, from_price double, to_price double, bids bigint, wins bigint"
    ranges = priced.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pooled_steps, schema)
    steps = ranges.repartition("platform").sortWithinPartitions(*order).mapInArrow(pooled_steps, schema)
    return steps.select(F.col("platform").alias("adplatformproviderid"), "step", "from_price", "to_price", "bids", "wins", (F.col("wins") / F.col("bids")).alias("chance"))
