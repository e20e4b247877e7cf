"""Sharding by balanced label propagation: equal texts move together while all shards keep the same number of rows.

Documents are linked if their texts are equal. Linked documents start in hashed shards. In each round the copies of a
text move to the shard where most of them are. Moves are granted in waves, up to a quota for each pair of shards: as
many as come back the other way, and the room that is left. Texts that are still split then, or for which their shard
has no room, move as a whole to shards with room. Texts with a large part of a shard's rows are dealt before all others.
So a text is split only where the room of a shard ends. Documents without a copy then fill the shards, so that their
sizes differ by one row at most.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window, functions as F

from touchline.llm.storage import stored

WAVES = 256
ROUNDS = 3
BLOCK_ROWS = 50_000
# A text is large if it has more than this part of a shard's rows; there are few of them at any size.
LARGE_PART = 64
DOCUMENT = ("doc_id", "text_crc32", "size")


def numbered(rows: DataFrame, group: str, blocks: int, order: tuple[str, ...] = DOCUMENT, weight: str = "1") -> DataFrame:
    """Add `place`, the weight of the rows before in the same group: by default a number from 0 without gaps.

    Rows are numbered inside hashed blocks; the blocks' weights give the offsets. No task sorts a whole group.
    """
    rows = rows.withColumn("block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    weights = rows.groupBy(group, "block").agg(F.sum(F.expr(weight)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy(group).orderBy("block")) - F.col("rows")
    window = Window.partitionBy(group, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = F.sum(F.expr(weight)).over(window) - F.expr(weight)
    offsets = weights.select(group, "block", before.alias("before"))
    placed = rows.withColumn("inside", inside).join(offsets, [group, "block"])
    return placed.withColumn("place", F.col("before") + F.col("inside")).drop("block", "before", "inside")


def granted_waves(wanted: dict[tuple[int, int], dict[int, int]], room: dict[int, int]) -> dict[tuple[int, int], int]:
    """For each pair (from, to), the number of waves that may move, given the rows of each wave."""
    totals = {pair: sum(waves.values()) for pair, waves in wanted.items()}
    limits = {}
    for (source, target), total in sorted(totals.items()):
        swapped = min(total, totals.get((target, source), 0))
        extra = min(max(0, room[target]), total - swapped)
        room[target] -= extra
        quota, waves = swapped + extra, wanted[source, target]
        limit = 0
        for wave in range(WAVES):
            quota -= waves.get(wave, 0)
            if quota < 0:
                break
            limit = wave + 1
        limits[source, target] = limit
    return limits


def propagate(copies: DataFrame, room: dict[int, int]) -> DataFrame:
    """Move the copies of each text (key, shard, copies) towards the shard that has most of them, round by round.

    Ties are broken by a hash, so that about as many copies move in either direction between two shards.
    """
    for turn in range(ROUNDS):
        place = F.struct("copies", F.xxhash64("key", "shard", F.lit(turn)), "shard")
        best = copies.groupBy("key").agg(F.max(place)["shard"].alias("target"))
        moves = copies.join(best, "key").withColumn("wave", F.pmod(F.xxhash64("key"), F.lit(WAVES)))
        moves = stored(moves, "shards")
        wanted: dict[tuple[int, int], dict[int, int]] = defaultdict(dict)
        left = dict(room)
        for row in moves.groupBy("shard", "target", "wave").agg(F.sum("copies").alias("rows")).collect():
            left[row["shard"]] -= row["rows"]
            if row["shard"] != row["target"]:
                wanted[row["shard"], row["target"]][row["wave"]] = row["rows"]
        limits = granted_waves(wanted, left)
        if not any(wave < limits[pair] for pair, waves in wanted.items() for wave in waves):
            break
        table = F.create_map(*(F.lit(each) for (a, b), limit in limits.items() for each in (a * len(room) + b, limit)))
        limit = F.coalesce(F.element_at(table, F.col("shard") * len(room) + F.col("target")), F.lit(0))
        moved = F.when(F.col("wave") < limit, F.col("target")).otherwise(F.col("shard"))
        copies = moves.select("key", moved.alias("shard"), "copies").groupBy("key", "shard").agg(F.sum("copies").alias("copies"))
    return copies


def take_room(room: dict[int, int], texts: DataFrame) -> None:
    """Subtract the copies of texts that have a shard from the room of that shard."""
    for row in texts.where("shard IS NOT NULL").groupBy("shard").agg(F.sum("copies").alias("rows")).collect():
        room[row["shard"]] -= row["rows"]


def settle(copies: DataFrame, room: dict[int, int], blocks: int) -> DataFrame:
    """One shard for each text (key, copies, shard), null for the few that lie across the end of a shard's room.

    Texts that are together stay while their shard has room. All others are lined up along the room that is left.
    """
    texts = copies.groupBy("key").agg(F.sum("copies").alias("copies"), F.min("shard").alias("shard"), F.max("shard").alias("last"))
    texts = texts.select("key", "copies", F.when(F.col("shard") == F.col("last"), F.col("shard")).otherwise(-1).alias("shard"))
    end = F.col("place") + F.col("copies")
    fits = end <= F.get(F.array(*(F.lit(room[shard]) for shard in range(len(room)))), F.col("shard"))
    texts = numbered(texts, "shard", blocks, ("key",), "copies")
    texts = stored(texts.select("key", "copies", F.when(fits, F.col("shard")).alias("shard")), "shards")
    take_room(room, texts)
    waiting = numbered(texts.where("shard IS NULL").withColumn("all", F.lit(0)), "all", blocks, ("key",), "copies")
    target, passed = F.lit(None).cast("int"), 0
    for shard in sorted(room, key=lambda each: -room[each]):
        inside = (F.col("place") >= passed) & (end <= passed + room[shard])
        target, passed = F.when(inside, F.lit(shard)).otherwise(target), passed + room[shard]
    waiting = stored(waiting.select("key", "copies", target.alias("shard")), "shards")
    take_room(room, waiting)
    return texts.where("shard IS NOT NULL").unionByName(waiting)


def dealt_parts(texts: dict[int, int], room: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """Parts (key, first, end, part_shard) of texts with so many copies, the largest first, each in the emptiest shard.

    A text is cut only if no shard has room for all that is left of it.
    """
    parts = []
    for key, copies in sorted(texts.items(), key=lambda each: (-each[1], each[0])):
        first = 0
        while first < copies:
            shard = max(room, key=lambda each: room[each])
            end = min(copies, first + room[shard])
            parts.append((key, first, end, shard))
            room[shard] -= end - first
            first = end
    return parts


def shard_linked(rows: DataFrame, room: dict[int, int], blocks: int) -> DataFrame:
    """Add a shard to each document (doc_id, text_crc32, size, key); null for documents without a copy."""
    spark, shards = rows.sparkSession, len(room)
    room = dict(room)
    copied = stored(rows.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1"), "shards")
    large = F.col("copies") * LARGE_PART > max(room.values())
    parts = dealt_parts({row["key"]: row["copies"] for row in copied.where(large).collect()}, room)
    start = F.pmod(F.xxhash64("doc_id", "key"), F.lit(shards)).cast("int")
    copies = rows.join(copied.where(~large), "key", "left_semi").groupBy("key", start.alias("shard")).agg(F.count("*").alias("copies"))
    texts = settle(propagate(copies, room), room, blocks)
    parts += dealt_parts({row["key"]: row["copies"] for row in texts.where("shard IS NULL").collect()}, room)
    cut = F.broadcast(spark.createDataFrame(parts, "key long, first long, end long, part_shard int"))
    whole = texts.where("shard IS NOT NULL").select("key", "shard")
    found = rows.join(whole.unionByName(cut.select("key", F.lit(-1).alias("shard")).distinct()), "key", "left")
    found = stored(found, "shards")
    dealt = numbered(found.where("shard = -1").drop("shard"), "key", blocks * shards)
    dealt = dealt.join(cut, "key").where("place >= first AND place < end")
    dealt = dealt.select(*rows.columns, F.col("part_shard").alias("shard"))
    return found.where("shard IS NULL OR shard >= 0").select(*rows.columns, "shard").unionByName(dealt)


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Per document: size (UTF-8 bytes and 1), text_crc32, law (`rows`), shard, slot (from 0 without gaps in each shard).

    Null texts count as empty. Equal rows are kept apart by their slots. `grown_shard` is null: adding a shard to a
    layout by rows moves documents between all shards.
    """
    text = F.coalesce("text", F.lit(""))
    size, crc = F.octet_length(text).cast("long") + 1, F.crc32(text.cast("binary"))
    rows = documents.select("doc_id", size.alias("size"), crc.alias("text_crc32"), F.xxhash64(text).alias("key"))
    rows = stored(rows, "shards")
    total = rows.count()
    blocks = total // BLOCK_ROWS + 1
    room = {shard: total // shards + (shard < total % shards) for shard in range(shards)}
    found = stored(shard_linked(rows, room, blocks).drop("key"), "shards")
    linked = numbered(found.where("shard IS NOT NULL"), "shard", blocks).withColumnRenamed("place", "slot")
    taken = {row["shard"]: row["count"] for row in found.where("shard IS NOT NULL").groupBy("shard").count().collect()}
    filled = numbered(found.where("shard IS NULL").select(*DOCUMENT, F.lit(0).alias("all")), "all", blocks)
    choice, passed = F, total - sum(taken.values())
    for number in reversed(range(shards)):
        passed -= room[number] - taken.get(number, 0)
        slot = F.col("place") - passed + taken.get(number, 0)
        choice = choice.when(F.col("place") >= passed, F.struct(F.lit(number).alias("shard"), slot.alias("slot")))
    filled = filled.withColumn("choice", choice).select(*DOCUMENT, "choice.shard", "choice.slot")
    law, slot, grown = F.lit("rows").alias("law"), F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    return linked.unionByName(filled).select("doc_id", "size", "text_crc32", law, "shard", slot.alias("slot"), grown)
