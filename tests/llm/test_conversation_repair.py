import random
import re
from hashlib import sha256
from itertools import product

from donorlens.llm.conversation_repair import cheapest_edits, repair_conversations

TURN = "conv_id long, turn long, role string, text string, audit string"
WHITE = " \t\n\x0b\x0c\r"


def least(faults, roles):
    """(cost, edits, repaired roles) by trying every edit at every place, from the last turn to the first."""
    legal = {"": "su", "s": "u", "u": "a", "a": "u"}
    behind = {"": (0, ""), "s": (4, "II"), "u": (2, "I"), "a": (0, "")}
    for fault, role in reversed(list(zip(faults, roles))):
        here = {}
        for _ in range(4):
            for last, fits in legal.items():
                options = [(3 + behind[last][0], "D" + behind[last][1])]
                new = fits[-1]
                if fault not in ("blank", "duplicate"):
                    extra = fault == "truncated"
                    options.append((2 + extra + behind[new][0], "R" + behind[new][1]))
                    if role in fits and role:
                        options.append((extra + behind[role][0], "K" + behind[role][1]))
                if new in here:
                    options.append((2 + here[new][0], "I" + here[new][1]))
                here[last] = min(options)
        behind = here
    return behind[""]


def by_hand(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x, _ in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], sha256(r[2].encode()).hexdigest()))
    seen, faults = set(), []
    for _, role, text in rows:
        shown = text.strip(WHITE)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    cost, audit = least(faults, [r[:1] for _, r, _ in rows])
    lines, queue, last = [], list(rows), ""
    for edit in audit:
        role, text = queue.pop(0)[1:] if edit != "I" else ("", "")
        if edit in "IR":
            role = "assistant" if last == "u" else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
            last = role[0]
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    numbers = [t for t, _, _ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            sha256("\n".join(lines).encode()).hexdigest())


def test_edits_are_the_cheapest_for_all_short_conversations():
    names = ["", "truncated"]
    kinds = [(fault, role) for fault in names for role in "sua?"] + [("blank", "u")]
    for n in range(5):
        for symbols in product(range(9), repeat=n):
            assert cheapest_edits(bytes(symbols)) == least(*zip(*[kinds[s] for s in symbols])) if n else cheapest_edits(b"") == (0, "")
    rng = random.Random(3)
    for _ in range(300):
        symbols = [rng.choice([0, 1, 2, 3, 5, 6, 8, 1, 2]) for _ in range(rng.randrange(5, 80))]
        assert cheapest_edits(bytes(symbols)) == least(*zip(*[kinds[s] for s in symbols]))


def test_repairs_equal_those_by_hand(spark):
    # Invented turns with deliberate faults.
    rng = random.Random(4)
    texts = ["Hello.", "What now?", "No mark", "", None, " \n", "Yes! ", "odd mark. ", "é…", "ok." * 20_000]
    roles = ["user", "assistant", "system", "user", "assistant", None, "", "tool"]
    rows = [(conv, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts), "x") for conv in range(60) for _ in range(rng.randrange(1, 15))]
    rows += [(99, i, "user" if i % 2 else "assistant", f"Turn {i}.", "x") for i in range(3000)]
    expected = spark.createDataFrame([(i,) for i in [*range(60), 99, 500]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair_conversations(spark.createDataFrame(rows, TURN).repartition(5), expected).collect()}
    assert got.pop(500) == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert got == {conv: by_hand([r for r in rows if r[0] == conv]) for conv in [*range(60), 99]}


def test_empty_tables_and_missing_ids(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Hi.", "x"), (None, 2, "assistant", "Yes.", "x")], TURN)
    assert [(r.conv_id, r.audit, r.cost) for r in repair_conversations(turns, turns).collect()] == [(None, "KK", 0)]
    assert repair_conversations(turns.limit(0), turns.limit(0)).count() == 0
