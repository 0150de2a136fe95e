"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in pairs. Rows may be kept, given another role or deleted, and
empty turns inserted. Each way to treat the rows up to some point is an item
with a weight (cost, edits so far); an agenda pops the lightest item and deduces
the next ones from it. As no deduction makes an item lighter, the goal item has
its lightest derivation once it is popped. Long conversations are derived in
parts, and deductions with two antecedents join the parts' items.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.session import fresh_path

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
CUT_OFF = 1  # more for a row that stays though its text breaks off
PART = 512  # rows whose items are derived together

# A row as one character: the initial of its role, and what is wrong with it.
SOUND, TRUNCATED, TO_DELETE = "suax", "SUAX", "0123"
ROLES = str.maketrans(TRUNCATED + TO_DELETE, SOUND * 2)
# What has been said last: nothing, the system, the user, the assistant.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
FOLLOWS = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
COMPLETE = (START, ASSISTANT)

Weight = tuple[int, str]


def _edits(row: str, last: str) -> Iterator[tuple[str, int, str]]:
    """(edit, cost, role said last afterwards) of every way to treat a row."""
    yield DELETE, COSTS[DELETE], last
    if row in TO_DELETE:
        return
    role, extra = row.translate(ROLES), CUT_OFF * (row in TRUNCATED)
    if role in FOLLOWS[last]:
        yield KEEP, COSTS[KEEP] + extra, role
    yield REROLE, COSTS[REROLE] + extra, FOLLOWS[last][-1]


@functools.lru_cache(maxsize=50_000)
def derive(rows: str, entry: str = START, goals: tuple[str, ...] = COMPLETE, every: bool = False) -> dict[str, Weight]:
    """The lightest derivation from `entry` through all `rows` to a role in `goals`: {role said last: weight}.

    Stops at the first goal item that is popped; with `every`, after all that can be reached.
    Equal costs are decided by the edits' letters. Of two derivations of an item
    with equal cost neither's letters begin the other's, as what follows would
    cost more, so longer derivations keep the order of their beginnings.
    """
    agenda: list[tuple[int, str, int, str]] = [(0, "", 0, entry)]
    final: set[tuple[int, str]] = set()
    found: dict[str, Weight] = {}
    while agenda:
        cost, audit, at, last = heapq.heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        if at == len(rows) and last in goals:
            found[last] = cost, audit
            if not every:
                break
        steps = [(INSERT, COSTS[INSERT], FOLLOWS[last][-1], at)]
        if at < len(rows):
            steps += [(*edit, at + 1) for edit in _edits(rows[at], last)]
        for letter, more, role, to in steps:
            if (to, role) not in final:
                heapq.heappush(agenda, (cost + more, audit + letter, to, role))
    return found


def lightest(rows: str) -> Weight:
    """Cost and edits of the cheapest repair of a conversation, its rows given as one character each."""
    if len(rows) <= PART:
        return min(derive(rows).values())
    items: dict[str, tuple[int, list[str]]] = {START: (0, [])}
    for i in range(0, len(rows), PART):
        joined: dict[str, tuple[int, list[str]]] = {}
        for entry, (cost, parts) in items.items():
            for last, (more, audit) in derive(rows[i : i + PART], entry, tuple(FOLLOWS), True).items():
                item = cost + more, [*parts, audit]
                # Parts are compared as the text that they form.
                if last not in joined or _before(item, joined[last]):
                    joined[last] = item
        items = joined
    cost, parts = functools.reduce(lambda a, b: b if _before(b, a) else a, (items[r] for r in COMPLETE if r in items))
    return cost, "".join(parts)


def _before(a: tuple[int, list[str]], b: tuple[int, list[str]]) -> bool:
    if a[0] != b[0]:
        return a[0] < b[0]
    same = next((i for i, (x, y) in enumerate(zip(a[1], b[1])) if x != y), len(a[1]))
    return "".join(a[1][same:]) < "".join(b[1][same:])


def _steps(rows: str, positions: np.ndarray, audit: str) -> dict[str, pa.Array]:
    """The edits as columns: the row each applies to (none: inserted), its letter and the role it gives."""
    letters = np.frombuffer(audit.encode(), "S1")
    own = letters != INSERT.encode()
    at = np.cumsum(own) - 1
    said, last = [], START
    for letter, i in zip(audit, at.tolist()):
        if letter != DELETE:
            last = rows[i].translate(ROLES) if letter == KEEP else FOLLOWS[last][-1]
        said.append(None if letter in (DELETE, KEEP) else {"u": "user", "a": "assistant"}[last])
    places = positions[np.maximum(at, 0)] if len(positions) else np.zeros(len(at), np.int64)
    return {"position": pa.array(places, mask=~own), "edit": pa.array(list(audit), pa.string()), "role": pa.array(said, pa.string())}


def number(conversations: DataFrame) -> DataFrame:
    """Write the rows (conv_id, turn, role, text) in order, each with its position, and read them again.

    Order: turn (null first), then role and text. A null role or text is one
    space. Ranges of (conv_id, turn) are dealt to tasks, so a long conversation is spread.
    """
    path = fresh_path(conversations.sparkSession, "conversations")
    blank = F.lit(" ")
    (
        conversations.select(
            "conv_id", F.col("turn").cast("long"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")
        )
        .repartitionByRange("conv_id", "turn")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("position", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    return conversations.sparkSession.read.parquet(path)


def faults(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, position, initial, fault) of numbered rows: the first that applies of
    blank (no text), duplicate (role and text came before) and truncated (the text doesn't end in . ! or ?)."""
    ending = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    said = rows.select(
        "conv_id", "turn", "position", F.substring("role", 1, 1).alias("initial"), ending.alias("ending"),
        F.md5(F.concat("role", F.lit("\n"), "text")).alias("said"),
    )
    repeated = said.groupBy("conv_id", "said").agg(F.min("position").alias("first"), F.count("*").alias("n")).where("n > 1")
    fault = (
        F.when(F.col("ending") == "", "blank").when(F.col("position") > F.col("first"), "duplicate")
        .when(~F.col("ending").isin(".", "!", "?"), "truncated")
    )
    return said.join(repeated, ["conv_id", "said"], "left").select(
        "conv_id", "turn", "position", "initial", fault.alias("fault")
    )


def plan(found: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of `faults`: conv_id, illegal, cost, audit, steps.

    `illegal` counts neighbours in an order that no sound conversation has;
    `audit` has the initial of every edit in order, `steps` the row that each
    applies to. A task reads its conversations in a sorted stream and holds
    one character and one position for each row of the open one, never texts.
    """
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    code = F.when(F.col("fault") == "truncated", F.upper(known)).when(
        F.col("fault").isNotNull(), F.translate(known, SOUND, TO_DELETE)
    ).otherwise(known)
    conv_type = found.schema["conv_id"].dataType.simpleString()
    step = pa.struct([("position", pa.int64()), ("edit", pa.string()), ("role", pa.string())])

    def repaired(conv_id: pa.Array, codes: list[str], positions: list[np.ndarray]) -> pa.RecordBatch:
        rows = "".join(codes)
        cost, audit = lightest(rows)
        roles = rows.translate(ROLES)
        legal = sum(roles[i : i + 2] in ("su", "ua", "au") for i in range(len(roles) - 1))
        steps = _steps(rows, np.concatenate(positions), audit)
        listed = pa.ListArray.from_arrays(pa.array([0, len(audit)], pa.int32()), pa.StructArray.from_arrays(list(steps.values()), fields=list(step)))
        return pa.record_batch(
            [conv_id, pa.array([len(rows) - 1 - legal]), pa.array([cost]), pa.array([audit]), listed],
            ["conv_id", "illegal", "cost", "audit", "steps"],
        )

    def conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, codes, positions = None, [], []
        done: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, places = batch.column("conv_id"), batch.column("position").to_numpy()
            letters = "".join(batch.column("code").to_pylist())
            keys = ids.to_pylist()
            starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
            for begin, end in zip(starts, [*starts[1:], len(keys)]):
                if codes and keys[begin] != open_id[0].as_py():
                    done.append(repaired(open_id, codes, positions))
                    codes, positions = [], []
                open_id = ids.slice(begin, 1)
                codes.append(letters[begin:end])
                positions.append(places[begin:end])
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                done = []
        if codes:
            yield repaired(open_id, codes, positions)

    return (
        found.select("conv_id", "position", code.alias("code"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(
            conversations,
            f"conv_id {conv_type}, illegal long, cost long, audit string, steps array<struct<position: bigint, edit: string, role: string>>",
        )
    )


def apply_plan(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, step, edit, role, text), to be read by ascending `step`."""
    edits = plans.select("conv_id", F.posexplode("steps").alias("step", "e")).select(
        "conv_id", "step", "e.position", "e.edit", F.col("e.role").alias("given")
    ).where(F.col("edit") != DELETE)
    return edits.join(rows.select("position", "role", "text"), "position", "left").select(
        "conv_id", "step", "edit", F.coalesce("given", "role").alias("role"),
        F.when(F.col("edit") == INSERT, F.lit("")).otherwise(F.col("text")).alias("text"),
    )


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations of (conv_id, turn, role, text); returns (repaired rows, report).

    Repaired rows are those of `apply_plan`. The report has one row per
    conversation: conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate, truncated, illegal, cost and audit. Null roles and
    texts count as one space, so such a text is blank; rows without turn come first.
    Rows that are repeated are duplicates. Other columns are ignored, and no rows
    give no conversations. Rows with a null conv_id form one conversation.
    """
    spark = conversations.sparkSession
    rows = number(conversations)
    paths = [fresh_path(spark, name) for name in ("conversation_faults", "conversation_plans")]
    faults(rows).write.parquet(paths[0])
    found = spark.read.parquet(paths[0])
    plan(found).write.parquet(paths[1])
    plans = spark.read.parquet(paths[1])
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = found.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).alias("gaps"),
        *(F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")),
    )
    report = plans.join(counts.withColumnRenamed("conv_id", "counted"), F.col("conv_id").eqNullSafe(F.col("counted"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    return apply_plan(rows, plans), report


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of every repaired conversation's "role:text" lines, to compare copies of a data set.

    Each conversation passes through one task as a stream, as the hash needs its order; texts aren't gathered.
    """
    conv_type = repaired.schema["conv_id"].dataType.simpleString()

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, digest = None, None
        ids: list = []
        sums: list[str] = []
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or conv_id != open_id:
                    if digest is not None:
                        ids.append(open_id)
                        sums.append(digest.hexdigest())
                    open_id, digest = conv_id, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    digest.update(f"\n{role}:{text}".encode())
            yield pa.record_batch([pa.array(ids, batch.schema.field("conv_id").type), pa.array(sums, pa.string())], ["conv_id", "sha256"])
            ids, sums, kind = [], [], batch.schema.field("conv_id").type
        if digest is not None:
            yield pa.record_batch([pa.array([open_id], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return (
        repaired.select("conv_id", "step", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step")
        .mapInArrow(hashed, f"conv_id {conv_type}, sha256 string")
    )
