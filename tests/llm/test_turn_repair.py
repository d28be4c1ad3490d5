"""Repairs against the best of all edits. The chats are made up for the test."""

import hashlib
import random
from functools import lru_cache

import pytest

from payscope.llm.turn_repair import repair_report, repaired_conversations

SCHEMA = "conv_id long, turn int, role string, text string, key string, position long"


def best(turns):
    """Cost and letters of the cheapest repair of (role, fault) pairs."""

    @lru_cache(maxsize=None)
    def way(i, done, inserted):
        # done: the roles so far, as far as they matter
        found = []
        if i == len(turns) and done in ("", "a"):
            found.append((0, ""))
        follow = lambda r: r == "a" if done == "u" else r == "u" or (r == "s" and done == "")
        go = lambda cost, letter, *to: found.append((cost + way(*to)[0], letter + way(*to)[1]))
        if inserted < 2:
            for r in "ua":
                if follow(r):
                    go(3, "I", i, r, inserted + 1)
        if i < len(turns):
            role, fault = turns[i]
            go(4, "D", i + 1, done, 0)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if follow(role[:1]):
                    go(extra, "K", i + 1, role[:1], 0)
                for r in "ua":
                    if follow(r):
                        go(3 + extra, "R", i + 1, r, 0)
        return min(found, default=(10**9, ""))

    for i in range(len(turns), 0, -1):  # from the end, so that no call goes deep
        for done in ("", "s", "u", "a"):
            way(i, done, 0)
    return way(0, "", 0)


def expected(rows):
    convs = {}
    for conv, turn, role, text, *_ in rows:
        convs.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in convs.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(t[2].encode()).digest()))
        seen, faults = set(), []
        for _, role, text in turns:
            bare = text.strip(" \t\n\x0b\x0c\r")
            faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
            seen.add((role, text))
        cost, audit = best(tuple((r, f) for (_, r, _), f in zip(turns, faults)))
        lines, i, last = [], 0, ""
        for letter in audit:
            following = "assistant" if last == "u" else "user"
            if letter != "I":
                _, role, text = turns[i]
                i += 1
            if letter != "D":
                role = role if letter == "K" else following
                lines.append(f"{role}:{'' if letter == 'I' else text}")
                last = role[0]
        known = [t for t, *_ in turns if t is not None]
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        initials = [r[:1] for _, r, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        sha = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        out[conv] = (conv, gaps, *counts, illegal, cost, audit, sha), lines
    return out


def sample(seed):
    rng = random.Random(seed)
    rows = []
    for conv in [None, *range(120)]:
        for turn in range(rng.choice([1, 2, 3, 5, 8, 40])):
            role = rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None, ""]) if rng.random() < 0.4 else ["user", "assistant"][turn % 2]
            text = rng.choice(["A.", "b?\n", "c", "", None, " \t", f"{turn} é.", f"{turn}", "long " * 3000 + "."])
            rows += [(conv, rng.choice([turn, turn, turn + 2, None]), role, text, "k", 1)] * rng.choice([1, 1, 1, 2])
    # one long conversation that only the user speaks in, and one that alternates
    rows += [(1000, t, "user", f"{t}.", "k", 1) for t in range(400)]
    rows += [(2000, t, "user" if t % 2 else "assistant", f"{t}{'.' * (t % 7 > 0)}", "k", 1) for t in range(400)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("chunk_turns", [16, 1 << 16])
def test_matches_the_best_of_all_edits(spark, chunk_turns):
    rows = sample(chunk_turns)
    want = expected(rows)
    chats = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: tuple(r) for r in repair_report(chats, chunk_turns=chunk_turns).collect()}
    assert got == {c: w[0] for c, w in want.items()}
    lines = {}
    for r in sorted(repaired_conversations(chats, chunk_turns=chunk_turns).collect(), key=lambda r: r.position):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {c: w[1] for c, w in want.items() if w[1]}


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
