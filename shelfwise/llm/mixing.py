"""Mix sources to target weights in equal-token blocks.

Every source gets a target in words. Sainte-Laguë's rule turns the targets
into whole blocks: a source's blocks are claimed at its target divided by
1/2, 3/2, 5/2, ..., and the highest quotients win. The shards share the blocks in
that order, so each gets a quota of whole blocks per source, in the same
proportions as the whole. The blocks that fill the quotas are picked from
the source's documents in a seeded random order.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: A source's random order is built from buckets of about so many words, each sorted on its own.
BUCKET_WORDS = 2_000_000


def targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in order of their names' code points, null last, weigh
    ``weights`` over and over and divide ``share`` times all words. A target
    stops at ``repeats`` times its source; the rest is divided again by weight
    until no target is above that.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(names)}
    result = {s: 0.0 for s in names}
    left, open_ = share * sum(sizes.values()), [s for s in names if sizes[s]]
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] >= repeats * sizes[s]]
        if not full:
            return result | {s: unit * weight[s] for s in open_}
        for s in full:
            result[s] = float(repeats * sizes[s])
            left -= result[s]
        open_ = [s for s in open_ if s not in full]
    return result


def apportion(wanted: Sequence[float], blocks: int) -> list[int]:
    """Divide ``blocks`` by Sainte-Laguë's rule; ties go to the earlier source."""
    if not sum(wanted):
        return [0] * len(wanted)
    # The number of quotients above a limit is known at once, so only the last few blocks are dealt one by one.
    claimed = lambda limit: [int(w / limit + 0.5) for w in wanted]
    low, high = sum(wanted) / (blocks + len(wanted)) / 2, 2.0 * sum(wanted) + 1
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (low, middle) if sum(claimed(middle)) <= blocks else (middle, high)
    given = claimed(high)
    while sum(given) < blocks:
        best = max(range(len(wanted)), key=lambda i: (wanted[i] / (given[i] + 0.5), -i))
        given[best] += 1
    return given


def shard_quotas(wanted: Sequence[float], blocks: int, shards: int) -> list[list[int]]:
    """Blocks of each source (row) up to the end of each shard.

    More blocks never take one from a source under this rule, so the shards' shares are
    what each adds to those before it.
    """
    return [list(row) for row in zip(*(apportion(wanted, blocks * (k + 1) // shards) for k in range(shards)))]


def mix(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    block_words: int = 64,
    shards: int = 64,
    seed: int = 17,
    out: str = "mix",
) -> DataFrame:
    """Add a struct column ``out`` saying what the mix takes of every document.

    ``size`` counts the document's words (null text: 0), ``source_size`` and
    ``target`` those of its source. The mix takes the whole document ``passes``
    times and once more the word ranges ``[from_a, to_a)`` and ``[from_b,
    to_b)``, which are empty for most; ``taken`` is the sum. ``shards`` has the output
    shard of each of these, in that order, by the first block it touches; it keeps to the shards' quotas. A source's taken words differ from its
    target by less than two blocks. Documents without words are taken zero
    times. Totals per source (one row each) go through the driver. A column
    called ``out`` is replaced, all others stay.
    """
    spark = docs.sparkSession
    m = lambda name: F.col(out)[name]
    sized = docs.withColumn(out, F.struct(F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.col(source).alias("of")))
    sizes = {r["of"]: r["n"] for r in sized.groupBy(m("of").alias("of")).agg(F.sum(m("size")).alias("n")).collect()}
    wanted = targets(sizes, weights, share, repeats)
    quotas = shard_quotas(list(wanted.values()), round(sum(wanted.values()) / block_words), shards)
    plan = []
    for (name, target), ends in zip(wanted.items(), quotas):
        blocks = -(-sizes[name] // block_words)
        # The last block of a source is mostly shorter, so one that is taken whole may need one more than its words suggest.
        granted = repeats * blocks if target >= repeats * sizes[name] else min(repeats * blocks, ends[-1])
        plan.append((name, sizes[name], target, blocks, granted, max(1, round(sizes[name] / BUCKET_WORDS)), ends))
    kinds = {
        "of": pa.string(), "source_size": pa.int64(), "target": pa.float64(), "blocks": pa.int64(),
        "granted": pa.int64(), "buckets": pa.int64(), "quotas": pa.list_(pa.int64()),
    }
    # From an Arrow table the plan needs no Python workers, which would take memory on every executor.
    sources = spark.createDataFrame(pa.table({c: pa.array([row[i] for row in plan], kind) for i, (c, kind) in enumerate(kinds.items())}))
    sources = sources.select("of", F.struct(*sources.columns[1:]).alias("plan"))

    def with_plan(rows: DataFrame, temporary: str) -> DataFrame:
        """``rows`` with the plan of their source in a column named ``temporary``."""
        side = sources.select(F.col("of").alias(f"{temporary}_of"), F.col("plan").alias(temporary))
        return rows.join(side, m("of").cast("string").eqNullSafe(F.col(f"{temporary}_of")), "left").drop(f"{temporary}_of")

    p = f"{out}_plan"
    order = F.xxhash64(F.col(key), F.lit(seed))
    rows = with_plan(sized, p)
    rows = rows.withColumn(out, F.struct(m("size").alias("size"), m("of").alias("of"), order.alias("order"), F.pmod(order, F.col(p)["buckets"]).alias("bucket")))
    totals = with_plan(sized.select(key, out), p).groupBy(m("of").alias("of"), F.pmod(order, F.col(p)["buckets"]).alias("bucket")).agg(F.sum(m("size")).alias("n"))
    before = F.sum("n").over(Window.partitionBy("of").orderBy("bucket")) - F.col("n")
    starts = totals.select(F.col("of").alias(f"{out}_of"), F.col("bucket").alias(f"{out}_bucket"), before.alias(f"{out}_before"))
    rows = rows.join(starts, m("of").eqNullSafe(F.col(f"{out}_of")) & (m("bucket") == F.col(f"{out}_bucket")), "left")
    within = F.sum(m("size")).over(Window.partitionBy(m("of"), m("bucket")).orderBy(m("order"), F.col(key), m("size")).rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn(f"{out}_before", F.col(f"{out}_before") + F.coalesce(within, F.lit(0)))

    # The words of a source form a ring. One pass takes it whole; the rest is one run of blocks that starts at a seeded block.
    plan_, start, size = F.col(p), F.col(f"{out}_before"), m("size")
    passes = F.when(plan_["blocks"] > 0, F.floor(plan_["granted"] / plan_["blocks"])).otherwise(0)
    rest = F.when(plan_["blocks"] > 0, plan_["granted"] % plan_["blocks"]).otherwise(0)
    first = F.when(plan_["blocks"] > 0, F.pmod(F.xxhash64(m("of"), F.lit(seed)), plan_["blocks"])).otherwise(0)
    end = first + rest
    clip = lambda edge: F.greatest(F.lit(0), F.least(size, edge - start)).cast("long")
    ranges = {
        "from_a": clip(first * block_words), "to_a": clip(F.least(end, plan_["blocks"]) * block_words),
        "from_b": F.lit(0).cast("long"), "to_b": F.when(end > plan_["blocks"], clip((end - plan_["blocks"]) * block_words)).otherwise(F.lit(0)).cast("long"),
    }

    def shard(turn, offset):
        """The shard whose quota the block ``offset`` words into the document fills, the ring being gone around ``turn`` times."""
        place = turn * plan_["blocks"] + F.pmod(F.floor((start + offset) / block_words) - first, plan_["blocks"])
        return F.least(F.lit(shards - 1), F.size(F.filter(plan_["quotas"], lambda filled: filled <= place)))

    whole_turns = F.filter(F.sequence(F.lit(0), F.lit(repeats)), lambda turn: (turn < passes) & (size > 0))
    part = lambda x: F.when(ranges[f"to_{x}"] > ranges[f"from_{x}"], shard(passes, ranges[f"from_{x}"]))
    result = F.struct(
        size.alias("size"), plan_["source_size"].alias("source_size"), plan_["target"].alias("target"), passes.cast("long").alias("passes"),
        *[value.alias(name) for name, value in ranges.items()],
        F.concat(F.transform(whole_turns, lambda turn: shard(turn, F.lit(0))), F.array_compact(F.array(part("a"), part("b")))).alias("shards"),
    )
    rows = rows.withColumn(out, result)
    taken = m("size") * m("passes") + m("to_a") - m("from_a") + m("to_b") - m("from_b")
    rows = rows.withColumn(out, F.col(out).withField("taken", taken))
    return rows.drop(p, f"{out}_of", f"{out}_bucket", f"{out}_before")


def taken_documents(mixed: DataFrame, text: str = "text", out: str = "mix", shard: str | None = None) -> DataFrame:
    """The documents a mix consists of, without its column ``out``.

    A document comes once per pass with its whole text, and once more for each
    range taken besides. A range that is only part of a document has its words
    joined by single spaces. ``shard`` names a column for the output shard, if wanted.
    """
    m, whole = F.col(out), F.col(text)
    words = F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))

    def part(start, end):
        cut = F.array_join(F.slice(words, (start + 1).cast("int"), (end - start).cast("int")), " ")
        return F.when(end > start, F.when(end - start == m["size"], whole).otherwise(cut))

    parts = F.concat(
        F.array_repeat(whole, F.when(m["size"] > 0, m["passes"]).otherwise(0).cast("int")),
        F.array_compact(F.array(part(m["from_a"], m["to_a"]), part(m["from_b"], m["to_b"]))),
    )
    kept = [c for c in mixed.columns if c not in (out, text)]
    taken = mixed.select(*kept, F.explode(F.arrays_zip(parts.alias("text"), m["shards"].alias("shard"))).alias(out))
    columns = [m["text"].alias(c) if c == text else F.col(c) for c in mixed.columns if c != out]
    return taken.select(*columns, *([m["shard"].alias(shard)] if shard else []))
