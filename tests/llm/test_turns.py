"""Repair of made-up conversations, against a shortest-path search over plain edits."""

import hashlib
import heapq
import random
import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from chequer.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return found


def plain_repair(rows):
    """Cheapest, then first in the alphabet, of all edits that lead to a sound order of speakers."""
    found, queue, done = faults(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, said = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in said)
        state = (i, roles[-1:])
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", i, roles + role[0], (*said, (role, ""))))
        if i < len(rows):
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, roles, said))
            if found[i] not in ("blank", "duplicate"):
                more = 3 * (found[i] == "truncated")
                role, text = rows[i]
                heapq.heappush(queue, (cost + more, audit + "K", i + 1, roles + (role[:1] or "-"), (*said, rows[i])))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 3, audit + "R", i + 1, roles + other[0], (*said, (other, text))))


def made_up_conversations():
    rng = random.Random(3)
    conversations = [[], [("system", "Be brief.")], [("user", "a.")] * 40, [("assistant", f"{i}!") for i in range(37)], [("tool", "x"), ("", "y.")]]
    for _ in range(250):
        roles = rng.choices(["user", "assistant", "system", "tool"], [5, 5, 1, 0.3], k=rng.randrange(1, 9))
        conversations.append([(r, rng.choice(["a.", "b?", "c! ", "cut", " ", "", "d.\n"])) for r in roles])
    return conversations


def test_repairs_equal_a_plain_search(spark):
    conversations = made_up_conversations()
    rows = [(c, 2 * i, r, t) for c, said in enumerate(conversations) for i, (r, t) in enumerate(said)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in range(len(conversations))], "conv_id long")
    got = {r["conv_id"]: r for r in turns.repaired_conversations(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert len(got) == len(conversations)
    for c, said in enumerate(conversations):
        cost, audit, text = plain_repair(said)
        row, found = got[c], faults(said)
        assert (row["cost"], row["audit"]) == (cost, audit), said
        assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest(), said
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = "".join(r[:1] or "-" for r, _ in said)
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row["gaps"] == max(len(said) - 1, 0)


def test_long_runs_are_crossed_at_once():
    cost, audit = turns.cheapest_edits(["u-"] * 100_000)
    assert cost == 150_000 and len(audit) == 100_000 and audit == "KR" * 50_000


def test_executors_need_no_copy_of_the_library():
    sent = cloudpickle.dumps(turns.cheapest_edits)
    read = "import pickle, sys; print(pickle.loads(sys.stdin.buffer.read())(['u-', 'a-', 'ab']))"
    done = subprocess.run([sys.executable, "-P", "-c", read], input=sent, capture_output=True, cwd="/", env={})
    assert done.stdout.decode().strip() == "(4, 'KKD')", done.stderr


def test_odd_turns(spark):
    """Null numbers come first, equal numbers go by role, and null texts are blank."""
    rows = [(1, None, "system", "Hi."), (1, 5, "user", "Q?"), (1, 5, "assistant", "A."), (1, 7, None, None), (None, 1, "user", "Q?"), (None, None, "user", None)]
    edits = turns.repair_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(e["edit"], e["turn"], e["role"]) for e in edits if e["conv"] == 1] == [
        ("K", None, "system"), ("I", None, "user"), ("K", 5, "assistant"), ("K", 5, "user"), ("D", 7, None), ("I", None, "assistant")]
    assert "".join(e["edit"] for e in edits if e["conv"] is None) == "DKI"
    assert turns.repair_turns(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("role", ["user", "assistant"])
def test_a_text_of_megabytes_passes_unchanged(spark, role):
    text = "word " * 600_000 + "end."
    edits = turns.repair_turns(spark.createDataFrame([(1, 0, role, text)], SCHEMA)).collect()
    assert text in [e["text"] for e in edits]
