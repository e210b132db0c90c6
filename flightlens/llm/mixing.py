"""Mixing sources to target weights, never more than a block off.

Each source is cut into blocks. Like tasks that share a processor in proportion
to their weights, block ``j`` of a source with weight ``w`` may take a place from
``floor(j / w)`` on and must have one before ``ceil((j + 1) / w)``. Every place goes to
the waiting block with the earliest deadline, which keeps each source less than
a block from its exact share at all times.

Small sources of about the same weight take turns in one lane, which has their
summed weight, so any number of sources can be mixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.text import whole_row

#: Weights are whole numbers of places per cycle; the order of a cycle repeats.
CYCLE = 1000
#: Rows of a source that one task numbers.
SECTION_ROWS = 5_000
#: Weights of the sources in a shared lane differ by at most this factor.
ALIKE = 1.1


def cycle_order(parts: Column) -> Column:
    """The source (by index) of each place of a cycle, for an array of places per source that add up to the cycle.

    Sources of equal deadline go by index. An array of one entry per place.
    """
    cycle = F.aggregate(parts, F.lit(0), lambda a, b: a + b)
    waiting = lambda done, place: F.array_min(
        F.transform(
            parts,
            lambda part, i: F.when(
                F.floor(F.get(done, i) * cycle / part) <= place,
                F.struct(F.ceil((F.get(done, i) + 1) * cycle / part).alias("deadline"), i.alias("source")),
            ),
        )
    )
    start = F.struct(F.transform(parts, lambda _: F.lit(0)).alias("done"), F.array().cast("array<int>").alias("order"))

    def place_next(state: Column, place: Column) -> Column:
        chosen = F.transform(F.array(waiting(state["done"], place)), lambda c: c["source"])
        return F.get(
            F.transform(
                chosen,
                lambda source: F.struct(
                    F.transform(state["done"], lambda n, i: n + F.when(i == source, 1).otherwise(0)).alias("done"),
                    F.concat(state["order"], F.array(source)).alias("order"),
                ),
            ),
            F.lit(0),
        )

    return F.aggregate(F.sequence(F.lit(0), cycle - 1), start, place_next, lambda state: state["order"])


def lane_parts(lanes: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """``lanes (lane, weight, ...)`` with ``part``: places per cycle in proportion to the weights, at least one each.

    Rounded by largest remainder.
    """
    everywhere = Window.partitionBy()
    spare = F.lit(cycle) - F.count(F.lit(1)).over(everywhere)
    shared = lanes.withColumn("spare", spare).withColumn("exact", F.col("weight") / F.sum("weight").over(everywhere) * F.col("spare"))
    shared = shared.withColumn("whole", F.floor("exact").cast("int"))
    left = F.col("spare") - F.sum("whole").over(everywhere)
    ranked = F.row_number().over(Window.orderBy(F.col("whole") - F.col("exact"), F.col("lane")))
    extra = (ranked <= left).cast("int")
    return shared.select(*lanes.columns, (F.col("whole") + extra + 1).cast("int").alias("part"))


def target_weights(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``sizes (source, rows)`` with the ``target`` that ``targets (source, weight)`` states; fails if one has none above 0."""
    stated = targets.groupBy(F.col("source").cast("string").alias("of")).agg(F.sum("weight").cast("double").alias("stated"))
    missing = F.raise_error(F.concat(F.lit("no target weight above 0 for source "), F.coalesce("source.named", F.lit("NULL"))))
    target = F.when(F.col("stated") > 0, F.col("stated")).otherwise(missing.cast("double"))
    return sizes.join(stated, F.col("source.named").eqNullSafe(F.col("of")), "left").select("source", "rows", target.alias("target"))


def source_lanes(sizes: DataFrame, block_rows: int, own_lanes: int) -> DataFrame:
    """``sizes (source, rows, target)`` with ``blocks``, ``weight``, and the source's ``lane``, ``turn`` and number of ``members`` there.

    Rows are to be mixed in proportion to ``target``. ``weight`` counts places, so it is higher for sources
    whose last block is far from full. A source with at least one ``own_lanes``-th of
    the total has a lane of its own.
    """
    blocks = F.ceil(F.col("rows") / block_rows)
    weight = F.col("target") * blocks * block_rows / F.col("rows")
    weighed = sizes.select("source", "rows", blocks.alias("blocks"), F.greatest(weight, F.lit(1e-12)).cast("decimal(38,12)").alias("weight"))
    total = weighed.agg(F.sum("weight").alias("total"))  # decimals add up alike in any order
    own = F.col("weight") * own_lanes >= F.col("total")
    share = F.col("weight").cast("double") / F.col("total").cast("double")
    alike = F.greatest(F.round(F.log(share) / F.log(F.lit(ALIKE))), F.lit(-300)).cast("int")  # so lanes stay fewer than places
    lane = F.struct(F.when(~own, alike).alias("alike"), F.when(own, F.col("source")).alias("source"))
    members = Window.partitionBy("lane")
    return (
        weighed.crossJoin(F.broadcast(total))
        .select("source", "rows", "blocks", "weight", lane.alias("lane"))
        .withColumn("members", F.count(F.lit(1)).over(members))
        .withColumn("turn", F.row_number().over(members.orderBy("source")) - 1)
    )


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    doc_id: str = "doc_id",
    smoothing: float = 0.9,
    block_rows: int = 16,
    max_passes: int | None = None,
    named_sources: int = CYCLE // 4,
    targets: DataFrame | None = None,
) -> DataFrame:
    """``docs`` as struct ``doc`` with ``place``, ``pass`` and ``block``: an order in which all sources keep their weights.

    ``place`` numbers the blocks of the mix, each holding up to ``block_rows`` rows
    of one source in random order. The mix runs until every source has been used
    in full, so no row is lost; sources that fall short of their weight start
    again (``pass`` 1, 2, ...) as often as it takes. If that is more than ``max_passes``
    times in all, where given, the job fails.

    ``targets (source, weight)`` states how the rows of all sources are to be mixed.
    Without it, weights are row counts to the power ``smoothing``: 1 keeps the
    natural shares, 0 makes all equal.

    Sources with at least one ``named_sources``-th of the total weight are scheduled
    one by one. Smaller ones of about the same weight take turns in the places of
    their lane, so the schedule is small however many sources there are.
    Rows without a source are a source of their own. An empty table gives no rows.

    Rows are numbered in sections by hash, so a source with a third of all rows
    is many tasks' work. Built-in functions only.
    """
    keyed = docs.select(whole_row(docs), F.struct(F.col(f"`{source}`").cast("string").alias("named")).alias("source"))
    sizes = keyed.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    smoothed = sizes.withColumn("target", F.pow("rows", F.lit(smoothing)))
    sources = source_lanes(smoothed if targets is None else target_weights(sizes, targets), block_rows, named_sources)
    last_turn = F.max((F.col("blocks") - 1) * F.col("members") + F.col("turn"))
    lanes = lane_parts(sources.groupBy("lane").agg(F.sum("weight").cast("double").alias("weight"), last_turn.alias("last_turn")))
    table = lanes.agg(F.sort_array(F.collect_list(F.struct("lane", "part", "last_turn"))).alias("all"))
    cycle = table.select("all", cycle_order(F.transform("all", lambda s: s["part"])).alias("order"))
    places = (
        cycle.select("all", F.posexplode("order").alias("at", "i"))
        .groupBy("all", "i")
        .agg(F.sort_array(F.collect_list("at")).alias("places"))
        .select(F.get("all", F.col("i")).alias("s"), "places")
        .select("s.lane", "s.part", "s.last_turn", "places")
    )
    place_of = lambda turn: F.floor(turn / F.col("part")) * CYCLE + F.get("places", F.pmod(turn, F.col("part")).cast("int"))
    last = F.max(place_of(F.col("last_turn"))).over(Window.partitionBy())
    plan = places.select(F.col("lane").alias("l"), "part", "places", last.alias("last"))

    order = F.xxhash64(F.col(f"doc.`{doc_id}`"), F.lit(1))
    sections = sizes.where(F.col("rows") > SECTION_ROWS)
    sections = sections.select(F.col("source").alias("s"), F.ceil(F.col("rows") / SECTION_ROWS).alias("sections"))
    # Sent to every task, one row per source with thousands of rows: a join by source would put a large source into one task.
    dealt = keyed.join(F.broadcast(sections), F.col("source") == F.col("s"), "left").select(
        "doc", "source", order.alias("random"), F.pmod(order, F.coalesce("sections", F.lit(1))).alias("section")
    )
    section_sizes = dealt.groupBy(F.col("source").alias("of"), F.col("section").alias("nth")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("of").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    offsets = section_sizes.select("of", "nth", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    offsets = offsets.join(sources.drop("rows", "weight"), F.col("of") == F.col("source")).drop("source")
    numbered = dealt.withColumn("local", F.row_number().over(Window.partitionBy("source", "section").orderBy("random")) - 1)
    placed = numbered.join(offsets, (F.col("source") == F.col("of")) & (F.col("section") == F.col("nth")))
    block = F.floor((F.col("offset") + F.col("local")) / block_rows)
    turn_of = lambda block: block * F.col("members") + F.col("turn")
    # The last cycle begins at or before the last place, and by its end a lane has had so many turns.
    turns = (F.floor(F.col("last") / CYCLE) + 1) * F.col("part")
    needed = F.floor(turns / (F.col("members") * F.col("blocks")))
    passes = F.transform(
        F.sequence(F.lit(0).cast("long"), needed),
        lambda p: F.struct(p.cast("int").alias("pass"), place_of(turn_of(F.col("block") + p * F.col("blocks"))).alias("place")),
    )
    chosen = F.col("p.pass")
    if max_passes is not None:
        chosen = F.when(chosen < max_passes, chosen).otherwise(F.raise_error(F.lit(f"the weights need more than {max_passes} passes")).cast("int"))
    return (
        placed.select("doc", "lane", "members", "turn", "blocks", block.alias("block"))
        .join(F.broadcast(plan), F.col("lane") == F.col("l"))
        .select("doc", "block", "last", F.explode(passes).alias("p"))
        .where(F.col("p.place") <= F.col("last"))
        .select("doc", F.col("p.place").alias("place"), chosen.alias("pass"), "block")
    )
