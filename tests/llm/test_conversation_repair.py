"""Conversation repair against a search over all edits, on made-up chat turns."""

from __future__ import annotations

import random

from strata.llm.conversation_repair import block_table, repair_conversations

FAULTS = " bdt"  # none, blank, duplicate, truncated
MOVES = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The lowest cost of a repair and its edits, from the initials and faults of the turns, by trying every edit."""
    def inserted(best: dict) -> dict:
        for _ in range(4):
            for state, (cost, edits) in list(best.items()):
                for role, to in MOVES[state].items():
                    if role != "s":
                        best[to] = min(best.get(to, (10**9, "")), (cost + 5, edits + "I"))
        return best

    best = inserted({"": (0, "")})
    for role, fault in turns:
        after: dict[str, tuple[int, str]] = {}
        for state, (cost, edits) in best.items():
            choices = [(cost + 2, edits + "D", state)]
            if fault not in "bd":
                left = cost + 5 * (fault == "t")
                choices += [(left, edits + "K", to) for r, to in MOVES[state].items() if r == role]
                choices += [(left + 1, edits + "R", to) for r, to in MOVES[state].items() if r != "s"]
            for total, done, to in choices:
                after[to] = min(after.get(to, (10**9, "")), (total, done))
        best = inserted(after)
    return min(best[state] for state in ("", "a") if state in best)


def test_blocks_give_the_cheapest_edits_and_the_first_among_equals():
    rng = random.Random(1)
    for _ in range(4000):
        turns = [(rng.choice("suao"), rng.choice("    bdt")) for _ in range(rng.randint(0, 11))]
        symbols = bytes(4 * FAULTS.index(f) + "suao".index(r) for r, f in turns)
        assert block_table().repair(symbols)[:2] == cheapest(turns), turns


def _faults(rows: list[tuple]) -> list[tuple[str, str]]:
    seen, out = set(), []
    for _, role, text in rows:
        end = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        out.append((role[:1] if role else "o", "b" if not end else "d" if (role, text) in seen else " " if end in ".!?" else "t"))
        seen.add((role, text))
    return out


def test_conversations_with_every_fault(spark):
    rng = random.Random(6)
    texts = ["Fine.", "Cut of", "", " \n", None, "Good? \t", "Ja!", "é.", " "]
    roles = ["user", "assistant", "system", "tool", None]
    rows = [(c, rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts), "x") for c in range(60) for _ in range(rng.randint(1, 9))]
    rows += [(None, t, "user", f"Question {t}.", "x") for t in range(3)]
    rows += [(99, t, "user" if t % 2 else "assistant", f"Turn {t}" + "." * (t % 7 > 0), "x") for t in range(9000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string").repartition(5)
    reports, repaired = repair_conversations(turns)

    left: dict = {}
    for r in repaired.collect():
        assert r["place"] == len(left.setdefault(r["conv_id"], []))
        left[r["conv_id"]].append((r["role"], r["text"]))
    found = {r["conv_id"]: r for r in reports.collect()}
    assert set(found) == {r[0] for r in rows}
    for conversation, report in found.items():
        own = sorted((r[1:4] for r in rows if r[0] == conversation),
                     key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode(), (r[2] or "").encode()))
        own = [(turn, role, text or "") for turn, role, text in own]
        faults, numbers = _faults(own), {r[0] for r in own} - {None}
        assert report["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [report[c] for c in ("blank", "duplicate", "truncated")] == [sum(f == k for _, f in faults) for k in "bdt"]
        assert report["illegal"] == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(faults, faults[1:]))
        assert (report["cost"], report["audit"]) == cheapest(faults)
        want, at = [], iter(own)
        for edit in report["audit"]:
            other = "assistant" if want and want[-1][0] == "user" else "user"
            _, role, text = (None, None, "") if edit == "I" else next(at)
            if edit != "D":
                want.append((role if edit == "K" else other, text))
        assert left.get(conversation, []) == want
    assert all(table.count() == 0 for table in repair_conversations(turns.limit(0)))
