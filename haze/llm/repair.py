"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation has at most one system turn, then user and assistant in turn.
What a row of a conversation allows is one symbol, made of its role and its fault.
A symbol acts on the four states of a conversation as a matrix of costs, and a run
of symbols as their product, with sums for products and minima for sums.  Runs that
repeat, in one conversation or in several, are found by pairing neighbours over and
over (Re-Pair).  Each pair becomes a rule whose matrix is computed once, from those
of its halves.  Beside each cost stands the text of the edits, as a rope of shared parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
BLANKS = " \t\n\x0b\x0c\r"

#: A rope is a text or the length and both parts of a longer one.
Rope = str | tuple
#: Cost and edits for each state before and after; None where no edits lead there.
Matrix = list[list[tuple[int, Rope] | None]]


def length(rope: Rope) -> int:
    return len(rope) if isinstance(rope, str) else rope[0]


def joined(a: Rope, b: Rope) -> Rope:
    size = length(a) + length(b)
    return a + b if size <= 8 and isinstance(a, str) and isinstance(b, str) else (size, a, b) if a and b else a or b


def precedes(a: Rope, b: Rope) -> bool:
    """Whether the text of ``a`` sorts before that of ``b``; parts that both share are not read."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x < y
            left += [x[n:]] if x[n:] else []
            right += [y[n:]] if y[n:] else []
        elif isinstance(y, str) or not isinstance(x, str) and x[0] >= y[0]:
            left += [x[2], x[1]]
            right.append(y)
        else:
            right += [y[2], y[1]]
            left.append(x)
    return bool(right)


def text_of(rope: Rope) -> str:
    parts, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            waiting += [part[2], part[1]]
    return "".join(parts)


def better(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    """The cheaper one, or of equally cheap ones the first by its text."""
    if a is None or b is None:
        return a or b
    return a if a[0] < b[0] or a[0] == b[0] and precedes(a[1], b[1]) else b


def product(a: Matrix, b: Matrix) -> Matrix:
    """What first ``a`` and then ``b`` do; ``a`` may have fewer rows."""
    out: Matrix = [[None] * 4 for _ in a]
    for i, row in enumerate(a):
        for k, first in enumerate(row):
            for j, then in enumerate(b[k]) if first else ():
                if then and (out[i][j] is None or first[0] + then[0] <= out[i][j][0]):
                    out[i][j] = better(out[i][j], (first[0] + then[0], joined(first[1], then[1])))
    return out


def matrix(steps: dict[tuple[int, int], tuple[int, Rope]]) -> Matrix:
    return [[steps.get((i, j)) for j in range(4)] for i in range(4)]


#: Turns that may be inserted before a row or at the end.  More than two never pay.
INSERTIONS = matrix({(i, i): (0, "") for i in range(4)}
                    | {(i, USER): (INSERT, "I") for i in (START, SYSTEM, ASSISTANT)}
                    | {(USER, ASSISTANT): (INSERT, "I")}
                    | {(i, ASSISTANT): (2 * INSERT, "II") for i in (START, SYSTEM)})


def symbol_matrix(role: str, fault: str) -> Matrix:
    """Edits of one row: ``role`` is its initial, ``fault`` one of b(lank), d(uplicate), t(runcated) and -."""
    steps = {(i, i): (DELETE, "D") for i in range(4)}
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for i, j, fits in ((START, SYSTEM, "s"), (START, USER, "u"), (SYSTEM, USER, "u"), (ASSISTANT, USER, "u"),
                           (USER, ASSISTANT, "a")):
            if role == fits:
                steps[i, j] = (KEEP + extra, "K")
            elif fits != "s":
                steps[i, j] = (REROLE + extra, "R")
    return product(INSERTIONS, matrix(steps))


def pair_up(sequences: list[list[int]], first_rule: int) -> tuple[list[list[int]], list[tuple[int, int]]]:
    """Replace the most frequent pair of neighbours by a new symbol until no pair occurs twice.

    Returns the shortened sequences and the pairs that ``first_rule`` and later symbols stand for.
    """
    row = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
    symbols = np.array([x for s in sequences for x in s], np.int64)
    rules: list[tuple[int, int]] = []
    while True:
        pairs = np.where(row[1:] == row[:-1], symbols[:-1] << 32 | symbols[1:], -1)
        kinds, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(kinds) or counts.max() < 2:
            break
        pair = int(kinds[counts.argmax()])
        rules.append((pair >> 32, pair & 0xFFFFFFFF))
        at = np.flatnonzero(pairs == pair)
        # In a run such as aaaa every second occurrence overlaps the one before.
        begins = np.concatenate(([True], np.diff(at) > 1))
        at = at[(np.arange(len(at)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]) % 2 == 0]
        symbols[at] = first_rule + len(rules) - 1
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, row = symbols[kept], row[kept]
    cuts = np.searchsorted(row, np.arange(len(sequences) + 1))
    return [symbols[a:b].tolist() for a, b in zip(cuts, cuts[1:])], rules


def cheapest_edits(conversations: list[str]) -> dict[str, tuple[int, str]]:
    """Cost and edits of distinct conversations; each is a text with role and fault of every row."""
    kinds = sorted({c[i:i + 2] for c in conversations for i in range(0, len(c), 2)})
    matrices = [symbol_matrix(*kind) for kind in kinds]
    number = {kind: i for i, kind in enumerate(kinds)}
    rows, rules = pair_up([[number[c[i:i + 2]] for i in range(0, len(c), 2)] for c in conversations], len(kinds))
    for a, b in rules:
        matrices.append(product(matrices[a], matrices[b]))
    out = {}
    for conversation, symbols in zip(conversations, rows):
        found: Matrix = [[(0, ""), None, None, None]]
        for symbol in symbols:
            found = product(found, matrices[symbol])
        found = product(found, INSERTIONS)
        cost, edits = better(found[0][START], found[0][ASSISTANT])
        out[conversation] = cost, text_of(edits)
    return out


def repaired_rows(conversation: str, edits: str) -> list[dict]:
    """The turns that the edits leave: the place of the source row, if any, and the new role, if any."""
    out, at, last = [], 0, ""
    for edit in edits:
        role = conversation[2 * at] if edit == "K" else "a" if last == "u" else "u"
        if edit != "D":
            out.append({"source": None if edit == "I" else at,
                        "role": None if edit == "K" else "assistant" if role == "a" else "user"})
            last = role
        at += edit != "I"
    return out


FOUND = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "edits array<struct<source: int, role: string>>")


def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())]))
    for batch in batches:
        marked = []
        for marks, says in zip(batch["marks"].to_pylist(), batch["says"].to_pylist()):
            seen: set[bytes] = set()
            parts = []
            for i, said in enumerate(says):
                fault = marks[2 * i + 1]
                parts.append(marks[2 * i] + ("d" if fault != "b" and said in seen else fault))
                seen.add(said)
            marked.append("".join(parts))
        found = cheapest_edits(list(set(marked)))
        edits = {c: repaired_rows(c, audit) for c, (_, audit) in found.items()}
        illegal = {c: sum(c[i] + c[i + 2] not in ("su", "ua", "au") for i in range(0, len(c) - 2, 2)) for c in found}
        numbers = [[c[1::2].count(fault) for c in marked] for fault in "bdt"]
        numbers += [[illegal[c] for c in marked], [found[c][0] for c in marked]]
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["turns"], *(pa.array(n, pa.int64()) for n in numbers),
             pa.array([found[c][1] for c in marked], pa.string()), pa.array([edits[c] for c in marked], kind)],
            ["conv_id", "turns", *(f.split()[0] for f in FOUND.split(", ")[:6]), "edits"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation at the least cost.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Rows count
    in order of their turn, null first; rows of one turn in order of role and text.
    Blank rows and those that say what their role said before must go; text should end
    with a stop, question or exclamation mark.

    Returns conv_id, ``gaps`` (missing turn numbers), the numbers of ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` rows (the last out of order), ``cost``, ``audit`` and ``repaired``,
    an array of role and text.  The audit has a letter for each edit: K(eep), R(erole),
    D(elete), I(nsert); of equally cheap ones it is the first in alphabetical order.
    A null role fits nowhere and is replaced, a null text is blank, and an empty table
    gives an empty result.  A conversation is one row of the result and must fit in it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    initial, end = F.substring(role, 1, 1), F.substring(F.rtrim(text, F.lit(BLANKS)), -1, 1)
    mark = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"),
                    F.when(end == "", "b").when(end.isin(".", "!", "?"), "-").otherwise("t"))
    said = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"), mark.alias("mark"),
                                            said.alias("said")).alias("row"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns")).select(
        "conv_id", "turns", F.array_join("turns.mark", "").alias("marks"), F.col("turns.said").alias("says"))
    kind = whole.schema
    found = whole.mapInArrow(solve, f"conv_id {kind['conv_id'].dataType.simpleString()}, "
                                    f"turns {kind['turns'].dataType.simpleString()}, {FOUND}")
    numbers = F.array_distinct(F.filter("turns.turn", F.isnotnull))
    gaps = F.when(F.size(numbers) > 0, F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)).otherwise(0)
    repaired = F.transform("edits", lambda e: F.struct(
        F.coalesce(e.role, F.get("turns", e.source).role).alias("role"),
        F.coalesce(F.get("turns", e.source).text, F.lit("")).alias("text")))
    return found.select("conv_id", gaps.cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal",
                        "cost", "audit", repaired.alias("repaired"))
