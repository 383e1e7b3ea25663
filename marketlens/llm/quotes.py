"""Conversations from messages that quote each other, as in mail and forums.

Quoted lines carry one mark for each level.  Lines are compared by hashes of a
normalised form.  All that is quoted at a level is looked up as a whole message
first, then each run of quoted lines as a part of a message, and only lines of
runs that no message holds are looked up one by one.  So a signature that many
messages share does not decide where a longer quote comes from.  Text comes from
the latest earlier message that wrote it; the message that accounts for most of
the text quoted at the lowest level is the one replied to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.components import component_labels
from marketlens.llm.tables import settled

MARKS = r"^(?:[ \t]?>)+"
BUCKET = 4096


def normal_line(line: Column) -> Column:
    """A line as compared: without quote marks, in lower case, with single blanks."""
    return F.btrim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))


def own_text(text: Column) -> Column:
    """What the author wrote: the lines without quote marks."""
    kept = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(MARKS))
    return F.btrim(F.array_join(kept, "\n"), F.lit(" \t\r\n"))


def latest_writer(lines: DataFrame) -> DataFrame:
    """For each quoted hash (level above 0), the last earlier message that has it as its own (level 0).

    A line or text may be in very many messages.  They are divided into ranges
    of ids; a range learns the last writer before it from one row for each
    range, so no task needs all messages with a common line.
    """
    lines = lines.withColumn("range", F.floor(F.col("message_id") / BUCKET))
    ranges = lines.groupBy("hash", "range").agg(
        F.max(F.when(F.col("level") == 0, F.col("message_id"))).alias("last"), F.max("level").alias("level")
    )
    earlier = Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.withColumn("carried", F.max("last").over(earlier)).where("level > 0").select("hash", "range", "carried")
    before = Window.partitionBy("hash", "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    writer = F.max(F.when(F.col("level") == 0, F.col("message_id"))).over(before)
    quoted = lines.withColumn("writer", writer).where("level > 0")
    return quoted.join(carried, ["hash", "range"]).withColumn("writer", F.coalesce("writer", "carried"))


def hashed_lines(messages: DataFrame) -> DataFrame:
    """(message_id, lines): level, hash and size of every line that is not blank, in order."""
    hashed = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", "")).alias("level"), normal_line(line).alias("line")
        ),
    )
    sized = F.transform(
        F.filter("hashed", lambda x: x["line"] != ""),
        lambda x: F.struct(x["level"].alias("level"), F.xxhash64(x["line"]).alias("hash"), F.length(x["line"]).cast("long").alias("size")),
    )
    return messages.where("message_id IS NOT NULL").select("message_id", hashed.alias("hashed")).select("message_id", sized.alias("lines"))


def whole_texts(lines: DataFrame) -> DataFrame:
    """(message_id, level, hash, size) of all that a message has at each level."""
    levels = lines.select("message_id", "lines", F.explode(F.array_distinct("lines.level")).alias("level"))
    part = F.filter("lines", lambda x: x["level"] == F.col("level"))
    return levels.select("message_id", "level", part.alias("part")).select(
        "message_id", "level", F.xxhash64("part.hash").alias("hash"), size_of("part").alias("size")
    )


def size_of(part: str) -> Column:
    return F.aggregate(f"{part}.size", F.lit(0).cast("long"), lambda total, size: total + size)


def quoted_runs(lines: DataFrame) -> DataFrame:
    """(message_id, level, part): the lines of each run of lines quoted at one level."""
    starts = F.filter(
        F.sequence(F.lit(1), F.size("lines")),
        lambda i: (i == 1) | (F.get("lines", i - 1)["level"] != F.get("lines", i - 2)["level"]),
    )
    runs = lines.where(F.size("lines") > 0).withColumn("starts", starts)
    runs = runs.select("message_id", "lines", "starts", F.posexplode("starts").alias("place", "start"))
    end = F.coalesce(F.get("starts", F.col("place") + 1), F.size("lines") + 1)
    runs = runs.select("message_id", F.slice("lines", F.col("start"), end - F.col("start")).alias("part"))
    return runs.select("message_id", F.get("part.level", F.lit(0)).alias("level"), "part").where("level > 0")


def own_runs(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """(message_id, hash) of the runs of own lines that begin and are as long as one of ``runs``."""
    own = lines.select("message_id", F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["hash"]).alias("own"))
    wanted = runs.select(F.get("part.hash", F.lit(0)).alias("first"), F.size("part").alias("length")).distinct()
    places = own.select("message_id", F.size("own").alias("count"), F.posexplode("own").alias("place", "first"))
    places = places.join(wanted, "first").where("place + length <= count")
    places = places.groupBy("message_id").agg(F.collect_set(F.struct("place", "length")).alias("places"))
    # Rows sharing an id also share the places, which may lie behind the end of one of them.
    fitting = F.filter("places", lambda x: x["place"] + x["length"] <= F.size("own"))
    hashes = F.transform(fitting, lambda x: F.xxhash64(F.slice("own", x["place"] + 1, x["length"])))
    return own.join(places, "message_id").select("message_id", F.explode(F.array_distinct(hashes)).alias("hash"))


def link_quotes(messages: DataFrame) -> DataFrame:
    """(message_id, reply_to): the message that each message answers, for those whose quotes were found."""
    lines = settled(hashed_lines(messages), "reply-lines")
    whole = settled(latest_writer(whole_texts(lines)).select("message_id", "level", "size", "writer"), "reply-texts")
    found = whole.where("writer IS NOT NULL")
    # Levels above one that was found whole cannot change the answer.
    known = F.min(F.when(F.col("writer").isNotNull(), F.col("level")))
    open_levels = whole.groupBy("message_id").agg(F.min("level").alias("lowest"), known.alias("known"))
    open_levels = open_levels.where("known IS NULL OR lowest < known").select("message_id", "known")
    runs = quoted_runs(lines.join(open_levels.select("message_id"), "message_id", "left_semi")).join(open_levels, "message_id")
    runs = settled(runs.where("known IS NULL OR level < known").drop("known"), "reply-runs")
    if not runs.isEmpty():
        quoted = runs.select("message_id", "level", F.xxhash64("part.hash").alias("hash"), size_of("part").alias("size"), "part")
        own = own_runs(lines, runs).withColumn("level", F.lit(0))
        parts = settled(latest_writer(quoted.unionByName(own, allowMissingColumns=True)), "reply-parts")
        single = parts.where("writer IS NULL").select("message_id", "level", F.explode("part").alias("line"))
        single = single.select("message_id", "level", "line.hash", "line.size")
        written = lines.select("message_id", F.explode("lines").alias("line")).where("line.level = 0")
        written = written.select("message_id", "line.level", "line.hash", "line.size").join(single.select("hash"), "hash", "left_semi")
        for more in (parts, latest_writer(single.unionByName(written))):
            found = found.unionByName(more.where("writer IS NOT NULL").select(found.columns))
    votes = found.groupBy("message_id", "level", "writer").agg(F.sum("size").alias("size"))
    # The lowest quote level first, then the most text, then the latest message.
    best = F.max(F.struct(-F.col("level"), F.col("size"), F.col("writer").alias("writer")))
    return votes.groupBy("message_id").agg(best.alias("best")).select("message_id", F.col("best.writer").alias("reply_to"))


def reply_depth(links: DataFrame) -> DataFrame:
    """(message_id, depth): how many messages each reply goes back, found by doubling the steps taken."""
    steps = settled(links.select("message_id", F.col("reply_to").alias("back"), F.lit(1).cast("long").alias("depth")), "replies")
    while True:
        next_steps = steps.select(F.col("message_id").alias("back"), F.col("back").alias("further"), F.col("depth").alias("more"))
        moved = steps.join(next_steps, "back", "left").select(
            "message_id", F.when(F.col("more").isNotNull(), F.col("further")).otherwise(F.col("back")).alias("back"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("more").isNotNull().alias("moved"),
        )
        moved = settled(moved, "replies")
        steps = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return steps.select("message_id", "depth")


def conversations_from_quotes(messages: DataFrame) -> DataFrame:
    """Messages as turns of conversations, without the quotes.

    ``messages`` has message_id (ascending in time), role and text.  Returns
    conversation_id (its first message), depth (replies back to the first
    message), message_id, reply_to, role and text, ordered so that a message
    follows what it answers.  A message that quotes nothing known starts a
    conversation.  Missing texts are empty; rows sharing an id stand side by
    side in the same place; rows without an id have no conversation and come
    first.
    """
    links = settled(link_quotes(messages), "reply-links")
    groups = component_labels(links.select(F.col("message_id").alias("a"), F.col("reply_to").alias("b")))
    groups = groups.withColumnRenamed("node", "message_id")
    placed = (
        messages.select("message_id", "role", own_text(F.coalesce("text", F.lit(""))).alias("text"))
        .join(links, "message_id", "left")
        .join(groups, "message_id", "left")
        .join(reply_depth(links), "message_id", "left")
    )
    return placed.select(
        F.coalesce("component", "message_id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).cast("long").alias("depth"),
        "message_id",
        "reply_to",
        "role",
        "text",
    ).orderBy("conversation_id", "depth", "message_id")
