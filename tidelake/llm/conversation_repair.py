"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  Edits are Keep (free), Rerole to user or
assistant (2), Delete (3) and Insert of an empty user or assistant turn (2).
Turns that are blank or repeat an earlier one must be deleted; a turn that
breaks off before its sentence ends costs 1 if it stays.  Of equally cheap
repairs the one whose edit initials are ASCII-least is chosen.

What it costs to finish from a row depends on four states only.  These cost
vectors are computed backwards but stored at checkpoints alone, a square root
of the rows apart; the walk forward computes one stretch at a time anew.

Rows are range-partitioned by conversation and turn.  A conversation that lies
within one partition is repaired there.  One that continues in another, or is
longer than a block, is handled as a chain of blocks, whose borders are the
checkpoints.  So no task holds more than a block, however long a conversation is.

Rows of one turn are taken by role, then text.  Null roles and texts count as
one space; rows without a turn come first.  An empty table gives no rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.tables import written

# Tasks carry this module's code, so executors need pyarrow only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows and characters that a block may hold.
BLOCK_ROWS, BLOCK_CHARS = 4096, 4_000_000
#: States: nothing yet, system turn seen, an answer is due, pair complete.
START, SYSTEM, ASKED, ANSWERED = range(4)
#: The turn that comes next in each state, and the state it leads to.
DUE = {START: ("user", ASKED), SYSTEM: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}
FITS = {(START, "s"): SYSTEM, **{(state, role[0]): after for state, (role, after) in DUE.items()}}
SOUND_PAIRS = {"su", "ua", "au"}
#: Cost of finishing after the last row, by state.
AT_END = (0, 4, 2, 0)
#: Code of a row that must go.  Other rows have their role's initial or "x", in upper case if they break off.
MUST_GO = "-"
WHITE = " \t\n\v\f\r"

BLOCKS = """conv_id long, part long, whole boolean, turns array<long>, roles array<string>, texts array<string>"""
REPAIRED = """conv_id long, part long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
    audit string, repaired array<struct<role: string, text: string>>"""


def costs_before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost of finishing from in front of a row, by state, given the costs from behind it."""
    costs = [3 + c for c in after]
    if code != MUST_GO:
        broken = code.isupper()
        for state, (_, then) in DUE.items():
            costs[state] = min(costs[state], 2 + broken + after[then])
            if (fits := FITS.get((state, code.lower()))) is not None:
                costs[state] = min(costs[state], broken + after[fits])
    asked, answered = costs[ASKED], costs[ANSWERED]
    costs[ASKED], costs[ANSWERED] = min(asked, 2 + answered), min(answered, 2 + asked)
    return min(costs[START], 2 + costs[ASKED]), min(costs[SYSTEM], 2 + costs[ASKED]), costs[ASKED], costs[ANSWERED]


def costs_before_all(codes: str, end: tuple[int, ...]) -> tuple[int, ...]:
    for code in reversed(codes):
        end = costs_before(code, end)
    return end


def cheapest_edits(codes: str, state: int = START, end: tuple[int, ...] = AT_END, last: bool = True) -> tuple[str, int]:
    """Initials of the cheapest edits of a stretch of rows, and the state they lead to.

    ``end`` has the costs from behind the stretch; ``last`` says that no rows follow it.
    """
    step = isqrt(len(codes)) + 1
    borders = list(range(0, len(codes), step))
    behind, costs = {}, end
    for at in reversed(borders):
        behind[at] = costs
        costs = costs_before_all(codes[at:at + step], costs)
    edits: list[str] = []
    for at in borders:
        stretch = codes[at:at + step]
        vectors = [behind[at]]
        for code in reversed(stretch):
            vectors.append(costs_before(code, vectors[-1]))
        vectors.reverse()
        i = 0
        while i < len(stretch):
            here, after, code = vectors[i], vectors[i + 1], stretch[i]
            broken, then = code.isupper(), DUE[state][1]
            if here[state] == 3 + after[state]:
                edits.append("D")
            elif here[state] == 2 + here[then]:
                edits.append("I")
                state = then
                continue
            elif (fits := FITS.get((state, code.lower()))) is not None and here[state] == broken + after[fits]:
                edits.append("K")
                state = fits
            else:
                edits.append("R")
                state = then
            i += 1
    while last and AT_END[state]:
        edits.append("I")
        state = DUE[state][1]
    return "".join(edits), state


def row_codes(roles: list[str], texts: list[str], repeated: set[bytes]) -> tuple[str, list[int]]:
    """Codes of rows, and how many are blank, repeated or cut off.  ``repeated`` has digests of earlier turns."""
    codes, faults, seen = [], [0, 0, 0], set()
    for role, text in zip(roles, texts):
        ending = text.rstrip(WHITE)[-1:]
        if not ending:
            faults[0] += 1
            codes.append(MUST_GO)
        elif (role, text) in seen or (repeated and turn_digest(role, text) in repeated):
            faults[1] += 1
            codes.append(MUST_GO)
        else:
            broken = ending not in ".!?"
            faults[2] += broken
            code = role[:1] if role[:1] in ("s", "u", "a") else "x"
            codes.append(code.upper() if broken else code)
        seen.add((role, text))
    return "".join(codes), faults


def turn_digest(role: str, text: str) -> bytes:
    return sha256(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")).digest()


def missing_turns(turns: list[int | None], before: int | None = None) -> int:
    known = [t for t in [before, *turns] if t is not None]
    return sum(b - a - 1 for a, b in zip(known, known[1:]) if b > a)


def unsound_pairs(roles: list[str], before: str | None = None) -> int:
    initials = [r[:1] for r in ([] if before is None else [before]) + roles]
    return sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:]))


def apply_edits(edits: str, roles: list[str], texts: list[str], state: int = START) -> list[dict]:
    """The turns that are left after the edits."""
    out, rows = [], zip(roles, texts)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        due, then = DUE[state]
        if edit == "K":
            then = FITS[state, role[:1]]
        out.append({"role": role if edit == "K" else due, "text": text})
        state = then
    return out


def repaired_row(conv_id: int, part: int, turns: list, roles: list[str], texts: list[str], find_edits: Callable) -> dict:
    """A whole conversation's repair."""
    codes, (blank, duplicate, truncated) = row_codes(roles, texts, set())
    edits, _ = find_edits(codes)
    return dict(conv_id=conv_id, part=part, gaps=missing_turns(turns), blank=blank, duplicate=duplicate, truncated=truncated,
                illegal=unsound_pairs(roles), cost=costs_before_all(codes, AT_END)[START], audit=edits,
                repaired=apply_edits(edits, roles, texts))


def as_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row.get("texts") or ()) + sum(len(x["text"]) for x in row.get("repaired") or ()) + 200
        if size > BLOCK_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _arrow(ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_schema(_parse_datatype_string(ddl))


def _into_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Sorted rows packed into blocks; ``whole`` says that a block is all of its conversation."""
    schema = _arrow(BLOCKS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[dict]:
            part, first, waiting = TaskContext.get().partitionId() << 33, True, None
            for conv_id, group in groupby(_rows(batches), key=lambda row: row[0]):
                if waiting:
                    yield waiting  # another conversation follows, so this one ended here
                block, chars, whole = ([], [], []), 0, not first
                for _, turn, role, text in group:
                    if len(block[0]) >= block_rows or chars > BLOCK_CHARS:
                        whole = False
                        yield dict(conv_id=conv_id, part=part, whole=False, turns=block[0], roles=block[1], texts=block[2])
                        part, block, chars = part + 1, ([], [], []), 0
                    for column, value in zip(block, (turn, role, text)):
                        column.append(value)
                    chars += len(text)
                waiting = dict(conv_id=conv_id, part=part, whole=whole, turns=block[0], roles=block[1], texts=block[2])
                part, first = part + 1, False
            if waiting:  # it may go on in the next partition
                yield waiting | {"whole": False}

        yield from as_batches(blocks(), schema)

    return rows.mapInArrow(pack, BLOCKS)


def _repaired_whole(blocks: DataFrame) -> DataFrame:
    schema = _arrow(REPAIRED)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_edits = lru_cache(maxsize=100_000)(cheapest_edits)  # most conversations are short and much alike
        yield from as_batches((repaired_row(*row, find_edits) for row in _rows(batches)), schema)

    return blocks.select("conv_id", "part", "turns", "roles", "texts").mapInArrow(repair, REPAIRED)


def _repeats(blocks: DataFrame) -> DataFrame:
    """``conv_id, part, repeated``: digests of a block's turns that an earlier block of the conversation has too."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, part, roles, texts in _rows(batches):
            found = list({turn_digest(r, t) for r, t in zip(roles, texts)})
            yield pa.RecordBatch.from_pydict({"conv_id": [conv_id] * len(found), "part": [part] * len(found), "digest": found})

    turns = blocks.select("conv_id", "part", "roles", "texts").mapInArrow(digests, "conv_id long, part long, digest binary")
    first = turns.groupBy("conv_id", "digest").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")
    return (turns.join(first, ["conv_id", "digest"]).where("part > first")
            .groupBy("conv_id", "part").agg(F.collect_list("digest").alias("repeated")))


def _repaired_chains(blocks: DataFrame) -> DataFrame:
    """Repairs conversations of several blocks: costs from the last block to the first, then edits from the first to the last."""
    coded_type = BLOCKS.replace("whole boolean", "codes string, faults array<long>")
    coded_schema, schema = _arrow(coded_type), _arrow(REPAIRED)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for conv_id, part, turns, roles, texts, repeated in _rows(batches):
                codes, faults = row_codes(roles, texts, set(repeated or ()))
                yield dict(conv_id=conv_id, part=part, codes=codes, faults=faults, turns=turns, roles=roles, texts=texts)

        yield from as_batches(rows(), coded_schema)

    known = blocks.select("conv_id", "part", "turns", "roles", "texts").join(_repeats(blocks), ["conv_id", "part"], "left")
    coded = written(known.mapInArrow(code, coded_type), "coded-turns")

    def backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, costs = None, AT_END
        for conv_id, part, codes in _rows(batches):
            last = conv_id != current
            current, costs = conv_id, AT_END if last else costs
            yield pa.RecordBatch.from_pydict({"conv_id": [conv_id], "part": [part], "behind": [list(costs)], "last": [last]})
            costs = costs_before_all(codes, costs)

    checkpoints = (coded.select("conv_id", "part", "codes").repartition("conv_id")
                   .sortWithinPartitions("conv_id", F.desc("part"))
                   .mapInArrow(backwards, "conv_id long, part long, behind array<long>, last boolean"))

    def forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            current, state, turn, role = None, START, None, None
            for conv_id, part, codes, faults, turns, roles, texts, behind, last in _rows(batches):
                first = conv_id != current
                if first:
                    current, state, turn, role = conv_id, START, None, None
                end = tuple(behind)
                edits, then = cheapest_edits(codes, state, end, last)
                yield dict(conv_id=conv_id, part=part, gaps=missing_turns(turns, turn), blank=faults[0], duplicate=faults[1],
                           truncated=faults[2], illegal=unsound_pairs(roles, role),
                           cost=costs_before_all(codes, end)[START] if first else 0, audit=edits,
                           repaired=apply_edits(edits, roles, texts, state))
                state, role = then, roles[-1]
                turn = next((t for t in reversed(turns) if t is not None), turn)

        yield from as_batches(rows(), schema)

    return (coded.join(checkpoints, ["conv_id", "part"])
            .select("conv_id", "part", "codes", "faults", "turns", "roles", "texts", "behind", "last")
            .repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(forwards, REPAIRED))


def repair(turns: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Repairs conversations given as rows of ``conv_id, turn, role, text``; further columns are left out.

    Returns the repaired turns (``repaired``) and edit initials (``audit``) of
    each conversation, with the number of ``gaps`` in the turn numbers, of
    ``blank``, ``duplicate`` and ``truncated`` turns, of ``illegal`` neighbours,
    and the repair's ``cost``.  A very long conversation has several rows, to be
    read in the order of ``part``; its figures are the sums over them.
    """
    spark = turns.sparkSession
    plain = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    # A short beginning of the text is enough to deal out the rows of one turn, and keeps the sampled bounds small.
    dealt = plain.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "conv_id", "turn", "role", F.left("text", F.lit(40)))
    blocks = written(_into_blocks(dealt.sortWithinPartitions("conv_id", "turn", "role", "text"), block_rows), "turn-blocks")
    return _repaired_whole(blocks.where("whole")).unionByName(_repaired_chains(blocks.where("NOT whole")))


def with_damage(turns: DataFrame) -> DataFrame:
    """Conversations with typical faults, to try the repair on: by a hash of ``conv_id:turn``, of 20 turns one is
    lost, one emptied, one loses its full stops, one comes twice and one is ascribed to the user."""
    value = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    draw = F.crc32(F.concat(value("conv_id"), F.lit(":"), value("turn")).cast("binary")) % 20
    text: Column = F.when(draw == 1, "").when(draw == 2, F.regexp_replace(value("text"), "[.!?]", "")).otherwise(value("text"))
    times = F.when(draw == 0, 0).when(draw == 3, 2).otherwise(1)
    return (turns.select("conv_id", "turn", F.when(draw == 4, "user").otherwise(value("role")).alias("role"), text.alias("text"),
                         F.explode(F.array_repeat(F.lit(True), times)).alias("copy")).drop("copy"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its figures, all edit initials, and the SHA-256 of its ``role:text`` lines."""
    type_ = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    schema = _arrow(type_)
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for conv_id, parts in groupby(_rows(batches), key=lambda row: row[0]):
                lines, sums, audit, begun = sha256(), [0] * len(figures), [], False
                for _, _, edits, text, *values in parts:
                    sums = [a + b for a, b in zip(sums, values)]
                    audit.append(edits)
                    if text is not None:
                        lines.update((b"\n" if begun else b"") + text)
                        begun = True
                yield dict(zip(figures, sums), conv_id=conv_id, audit="".join(audit), repaired_sha256=lines.hexdigest())

        yield from as_batches(rows(), schema)

    line = lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    text = F.when(F.size("repaired") > 0, F.array_join(F.transform("repaired", line), "\n").cast("binary"))
    return (repaired.select("conv_id", "part", "audit", text.alias("text"), *figures).repartition("conv_id")
            .sortWithinPartitions("conv_id", "part").mapInArrow(digest, type_))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damages all conversations, repairs them, and returns figures, edits and digest of each, lost ones included."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet").select("conv_id", "turn", "role", "text")
    found = conversation_digests(repair(with_damage(turns)))
    all_of_them = turns.select(F.col("conv_id").cast("long")).distinct()
    figures = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return all_of_them.join(found, "conv_id", "left").select(
        "conv_id", *figures, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
