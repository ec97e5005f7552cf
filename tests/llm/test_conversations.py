"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import heapq
import random
import re
from hashlib import sha256

from tidelake.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, part string, cost string"


def by_search(roles, codes):
    """Cheapest edits, ASCII-least, found by trying edit strings in the order of cost and letters."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, left = heapq.heappop(heap)
        if (i, left) in done or not re.fullmatch("s?(ua)*u?", left):
            continue
        if i == len(codes) and re.fullmatch("(s?(ua)+)?", left):
            return cost, edits
        done.add((i, left))
        for role in "ua":
            heapq.heappush(heap, (cost + 2, edits + "I", i, left + role))
        if i < len(codes):
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, left))
            if codes[i] != "-":
                stays = codes[i].isupper()
                heapq.heappush(heap, (cost + stays, edits + "K", i + 1, left + (roles[i][:1] or "?")))
                for role in "ua":
                    heapq.heappush(heap, (cost + stays + 2, edits + "R", i + 1, left + role))


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(400):
        codes = "".join(rng.choices("suaxSUAX-", weights=[1, 4, 4, 1, 1, 1, 1, 1, 1], k=rng.randint(0, 7)))
        edits, _ = conversation_repair.cheapest_edits(codes)
        cost = conversation_repair.costs_before_all(codes, conversation_repair.AT_END)[0]
        assert (cost, edits) == by_search(list(codes.lower()), codes), codes


def made_up(rng, conversations=40):
    rows = []
    for c in range(conversations):
        for turn in range(rng.randint(1, 9) if c else 300):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""])
            text = rng.choice(["Yes.", "No!", "Why?", "so", "", " \n", None, "long " * 50 + "."]) if rng.random() < 0.5 else f"Line {rng.random()}."
            rows.append((c, rng.choice([turn, turn, turn, None, 3]), role, text, "x", "y"))
    return rows + rows[:20]


def figures(rows):
    """The same repair, written down plainly for one conversation."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    seen, codes, faults, roles = set(), "", [0, 0, 0], [r for _, _, r, _ in rows]
    for _, _, role, text in rows:
        ends = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = 0 if not ends else 1 if (role, text) in seen else 2 if ends[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        code = role[0] if role[:1] in ("s", "u", "a") else "x"
        codes += "-" if fault in (0, 1) else code.upper() if fault == 2 else code
    turns = {t for known, t, _, _ in rows if known}
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *faults, illegal), codes, rows


def test_long_conversations_give_the_same_in_blocks(spark):
    rows = made_up(random.Random(6))
    table = spark.createDataFrame(rows, SCHEMA)
    got = {n: {r.conv_id: r for r in conversation_repair.conversation_digests(conversation_repair.repair(table, n)).collect()} for n in (7, 4096)}
    assert got[7] == got[4096] and len(got[7]) == 40
    for c, row in got[7].items():
        counts, codes, ordered = figures([r[1:4] for r in rows if r[0] == c])
        assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == counts
        assert row.cost == conversation_repair.costs_before_all(codes, conversation_repair.AT_END)[0]
        left, it, initials = [], iter(ordered), ""
        for edit in row.audit:  # rebuilds the conversation from its edits alone
            role, text = ("", "") if edit == "I" else next(it)[2:]
            if edit != "D":
                due = "assistant" if initials.endswith("u") else "user"
                left.append(f"{role if edit == 'K' else due}:{text}")
                initials += left[-1][0]
        assert next(it, None) is None and re.fullmatch("(s?(ua)+)?", initials)
        assert row.repaired_sha256 == sha256("\n".join(left).encode()).hexdigest()


def test_damage_and_lost_conversations(spark, odd_dir):
    rows = conversation_repair.repaired_conversations(spark, odd_dir).collect()
    ids = {r.conv_id for r in spark.read.parquet(f"{odd_dir}/conversations.parquet").select("conv_id").collect()}
    assert len(rows) == len(ids) and {r.conv_id for r in rows} == ids
    assert all(set(r.audit) <= set("DIKR") for r in rows)
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair(conversation_repair.with_damage(empty)).collect() == []
