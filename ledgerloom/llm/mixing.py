"""An order of documents in which every source keeps its target weight.

Documents of a source form blocks.  Blocks are scheduled as in proportionate-fair
(Pfair) scheduling: with weight ``w``, block ``k`` (from 0) is released at
``floor(k / w)`` and due at ``ceil((k + 1) / w)``, and every place goes to the
released block that is due first.  At any point a source is then less than one
block away from its exact share.  When a source runs out, the rest go on with
their weights scaled up, so all documents are used once.

Weights are integer parts of one period, and the schedule repeats with it.  The
driver thus plans one period for each time a source runs out, whatever the size
of the corpus, and tasks compute the place of each block from that.

A null source is a source of its own.  Ids may be null or repeated; within a
source the order is random but fixed.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Groups into which each source is split for numbering its documents.
SPLITS = 1024


def period(parts: dict[str, int]) -> dict[str, list[int]]:
    """Places of each source's blocks in one period, earliest deadline first."""
    length = sum(parts.values())
    coming = [(0, source, 0) for source in sorted(parts)]
    heapq.heapify(coming)
    ready: list[tuple[int, str, int]] = []
    places: dict[str, list[int]] = {source: [] for source in parts}
    for place in range(length):
        while coming and coming[0][0] <= place:
            _, source, k = heapq.heappop(coming)
            heapq.heappush(ready, (-(-(k + 1) * length // parts[source]), source, k))
        _, source, k = heapq.heappop(ready)
        places[source].append(place)
        if k + 1 < parts[source]:
            heapq.heappush(coming, ((k + 1) * length // parts[source], source, k + 1))
    return places


def schedule(blocks: dict[str, int], parts: dict[str, int]) -> list[tuple[str, int, int, int, int, list[int]]]:
    """Runs ``(source, first_block, end_block, first_place, length, places)``:
    one for each source and each stretch between two sources' ends."""
    done, at, runs = dict.fromkeys(blocks, 0), 0, []
    while active := {s: parts[s] for s, n in blocks.items() if done[s] < n}:
        places, length = period(active), sum(active.values())
        last = {s: divmod(blocks[s] - done[s] - 1, active[s]) for s in active}
        end = min(n * length + places[s][k] for s, (n, k) in last.items()) + 1
        for s in active:
            used = end // length * active[s] + bisect_left(places[s], end % length)
            if used:
                runs.append((s, done[s], done[s] + used, at, length, places[s]))
                done[s] += used
        at += end
    return runs


def target_parts(counts: dict[str, int], weights: dict[str, float] | None, power: float, resolution: int) -> dict[str, int]:
    """Weights as parts of about ``resolution``, at least one each.  Without
    given weights they follow each source's size to ``power``."""
    raw = {s: (weights or {}).get(s, 0.0) if weights else n**power for s, n in counts.items()}
    total = sum(raw.values()) or 1.0
    return {s: max(1, round(resolution * x / total)) for s, x in raw.items()}


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    power: float = 0.5,
    block: int = 16,
    source: str = "source",
    id_col: str = "doc_id",
    resolution: int = 1000,
) -> DataFrame:
    """Add ``mix_block`` (the number of the document's block in its source) and
    ``mix_position`` (ascending in the mixed order; places of a source's last,
    shorter block may stay empty).

    Sources missing in ``weights`` get the smallest weight.
    """
    spark = docs.sparkSession
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("mix_block", "mix_position")]
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    split = F.pmod(F.xxhash64(id_col), F.lit(SPLITS))
    keyed = docs.select(F.struct(*own).alias("row"), name.alias("name"), split.alias("split"), F.col(id_col).alias("id"))
    splits = keyed.groupBy("name", "split").agg(F.count("*").alias("n"))
    counts = {r["name"]: r["total"] for r in splits.groupBy("name").agg(F.sum("n").alias("total")).collect()}
    named = {f"={s}": w for s, w in weights.items()} if weights else None
    runs = schedule({s: -(-n // block) for s, n in counts.items()}, target_parts(counts, named, power, resolution))
    planned = spark.createDataFrame(runs, "run string, first long, end long, start long, length long, places array<long>")

    before = Window.partitionBy("name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("name", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("name", "split").orderBy(F.xxhash64("id", F.lit(1)), "id")
    numbered = keyed.withColumn("rank", F.row_number().over(order) - 1).join(offsets, ["name", "split"])
    rank = F.col("rank") + F.col("before")
    numbered = numbered.select("row", "name", (rank % block).alias("within"), F.floor(rank / block).alias("mix_block"))
    here = (F.col("name") == F.col("run")) & (F.col("mix_block") >= F.col("first")) & (F.col("mix_block") < F.col("end"))
    step, parts = F.col("mix_block") - F.col("first"), F.size("places")
    place = F.col("start") + F.floor(step / parts) * F.col("length") + F.element_at("places", (step % parts + 1).cast("int"))
    return numbered.join(F.broadcast(planned), here).select("row.*", "mix_block", (place * block + F.col("within")).alias("mix_position"))
