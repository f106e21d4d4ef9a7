"""Row numbers within groups: right positions, and rows that are dealt out only once."""

from pyspark.sql import functions as F

from gambit.functions.ordinal import ordinal
from tests.plans import dealt_out


def test_positions_and_one_exchange_of_the_rows(spark):
    # Values in several top and middle buckets, in two groups with three coarse values each.
    rows = [(g, c, top * 2**32 + mid * 2**16 + low, f"{g}-{c}") for g in (1, 2) for c in (0, 1, 5)
            for top in (0, 3) for mid in (0, 7) for low in range(g + c)]
    df = spark.createDataFrame(rows, "g long, c long, by long, note string")
    placed = ordinal(df, ["g"], "by", "place", coarse=[-F.col("c")])
    for g in (1, 2):
        order = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        assert [tuple(r)[:4] for r in placed.where(F.col("g") == g).orderBy("place").collect()] == order
        assert [r.place for r in placed.where(F.col("g") == g).orderBy("place").collect()] == [*range(1, len(order) + 1)]
    assert sum("note" in columns for columns in dealt_out(placed)) == 1
