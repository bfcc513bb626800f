"""Cheapest repair of damaged conversations, decided while their turns stream by.

A repaired conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  Roles count by their first letter.  Edits:

* K keeps a turn,
* R keeps it under another role, user or assistant (2),
* D deletes it (3), and must delete blank turns and repetitions,
* I inserts an empty user or assistant turn (2).

A turn that stays although its text is cut off, ending without ``.``, ``!`` or ``?``,
costs 1 more.  Of equally cheap repairs, the one whose edits come first in ASCII
order is taken.

The best repairs that end in each state are the survivors of a Viterbi search.  They
are leaves of a tree of back pointers in which every edit counts the edits that
follow it.  What no survivor builds on is dropped, and edits leave the tree as soon as
all survivors share them, so memory holds only what is still undecided.  Equally
cheap repairs are told apart by the order of the survivors' whole undecided edits,
which each step updates from the one before.

Turns are sorted by number, those without one first, then by role and text.  Null
roles and texts count as empty; rows without a conversation form one of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
BATCH_ROWS, BATCH_CHARS = 5_000, 8 << 20

START, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_NAMES = {"u": "user", "a": "assistant"}
# Inserted turns that complete a repair ending in a state.
_ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
# What it costs at most to go on from the first state as one could from the second.
_STAND_IN = {(ASSISTANT, SYSTEM): 0, (ASSISTANT, START): 3, (USER, ASSISTANT): 2, (ASSISTANT, USER): 2,
             (USER, SYSTEM): 2, (USER, START): 5}


@lru_cache(maxsize=1024)
def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """``(state, next state, cost, edits)`` of all ways to deal with a turn."""
    moves = [(state, state, 3, "D") for state in _FOLLOWS]
    if fault in ("blank", "duplicate"):
        return moves
    for state, follows in _FOLLOWS.items():
        inserted = [(follows["u" if "u" in follows else "a"], 2, "I")]
        for at, cost, edits in [(state, 0, ""), *inserted]:
            cost += fault == "truncated"
            for role, after in _FOLLOWS[at].items():
                if role == initial:
                    moves.append((state, after, cost, edits + "K"))
                elif role in _NAMES:
                    moves.append((state, after, cost + 2, edits + "R"))
    return moves


class _Edits:
    """A node of the back-pointer tree: the edits that deal with one turn."""

    __slots__ = ("parent", "edits", "turn", "followers")

    def __init__(self, parent: _Edits | None, edits: str, turn):
        self.parent, self.edits, self.turn, self.followers = parent, edits, turn, []
        if parent:
            parent.followers.append(self)


class Repair:
    """The search over one conversation.

    ``add`` takes the next turn, ``end`` closes the conversation; both yield
    ``(edit, role, turn)`` for what is decided, with no turn for inserted ones.
    A turn is any tuple that starts with its role.
    """

    def __init__(self):
        self.root, self.state = _Edits(None, "", None), START
        # state -> (cost, place in the order of edits, last node)
        self.best = {START: (0, 0, self.root)}

    def add(self, turn: tuple, fault: str | None) -> Iterator[tuple]:
        found: dict[int, tuple] = {}
        for state, after, cost, edits in _moves(turn[0][:1], fault):
            if state in self.best:
                before, place, _ = self.best[state]
                key = (before + cost, place, edits, state)
                if after not in found or key < found[after]:
                    found[after] = key
        for (better, worse), cost in _STAND_IN.items():
            if better in found and worse in found and found[better][0] + cost < found[worse][0]:
                del found[worse]
        old = [node for _, _, node in self.best.values()]
        # No survivor's edits begin another's, so these places order all that follows.
        order = sorted(found, key=lambda s: found[s][1:3])
        self.best = {s: (found[s][0], place, _Edits(self.best[found[s][3]][2], found[s][2], turn))
                     for place, s in enumerate(order)}
        for node in old:
            while node.parent and not node.followers:
                node.parent.followers.remove(node)
                node = node.parent
        yield from self._decided()

    def _decided(self) -> Iterator[tuple]:
        while len(self.root.followers) == 1:
            [self.root] = self.root.followers
            self.root.parent = None
            yield from self._spelled(self.root.edits, self.root.turn)

    def _spelled(self, edits: str, turn) -> Iterator[tuple]:
        for edit in edits:
            if edit == "D":
                yield edit, turn[0], turn
                continue
            role = turn[0] if edit == "K" else _NAMES["u" if "u" in _FOLLOWS[self.state] else "a"]
            self.state = _FOLLOWS[self.state][role[0]]
            yield edit, role, None if edit == "I" else turn

    def end(self) -> Iterator[tuple]:
        _, _, state = min((cost + 2 * len(_ENDINGS[s]), place, s) for s, (cost, place, _) in self.best.items())
        path, node = [], self.best[state][2]
        while node is not self.root:
            path.append(node)
            node = node.parent
        for node in reversed(path):
            yield from self._spelled(node.edits, node.turn)
        yield from self._spelled(_ENDINGS[state], None)


def faults(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """``(id, turn, role, text, copy, fault)`` with each conversation in one task, in order.

    ``fault`` is the first that holds: ``blank`` (white space only), ``duplicate``
    (an earlier turn has this role and text) or ``truncated``; null if none does.
    """
    rows = turns.select(F.col(id).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text")).repartition("id")
    # The rows of an id lie in one partition already: this sorts them, and moves none.
    earlier = Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    return rows.withColumn("copy", F.row_number().over(earlier)).withColumn(
        "fault", F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")).sortWithinPartitions(
        "id", F.asc_nulls_first("turn"), "role", "text", "copy")


def repair(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """One row per edit, each conversation's in one partition and in order.

    Returns ``id``, ``turn``, ``edit`` (K, R, D or I), ``cost``, the ``role`` and ``text``
    after the edit (of a deleted turn: before it), and for all but inserted turns
    ``fault`` and ``misplaced``: whether its old role may not follow that of the turn
    before.  Other columns are left out.
    """
    rows = faults(turns, id, turn, role, text)
    types = dict(rows.dtypes)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        search, current, before = None, None, ""
        out, size = [], 0

        def edited(steps: Iterator[tuple]) -> None:
            nonlocal size
            for edit, role, turn in steps:
                _, number, text, fault, misplaced = turn or (None, None, "", None, None)
                cost = {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (fault == "truncated" and edit != "D")
                out.append((current, number, edit, cost, role, text, fault, misplaced))
                size += len(text)

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

        names = ["id", "turn", "edit", "cost", "role", "text", "fault", "misplaced"]
        for given in batches:
            kinds = [given.schema.field(0).type, given.schema.field(1).type, pa.string(), pa.int64(),
                     pa.string(), pa.string(), pa.string(), pa.bool_()]
            for key, number, role, text, fault in zip(*[c.to_pylist() for c in given.columns]):
                if search is None or key != current:
                    if search:
                        edited(search.end())
                    search, current, before = Repair(), key, None
                misplaced = before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
                edited(search.add((role, number, text, fault, misplaced), fault))
                if len(out) >= BATCH_ROWS or size >= BATCH_CHARS:
                    yield batch()
                    out, size = [], 0
        if search:
            edited(search.end())
            if out:
                yield batch()

    return rows.select("id", "turn", "role", "text", "fault").mapInArrow(
        run, f"id {types['id']}, turn {types['turn']}, edit string, cost bigint, role string, text string, "
             "fault string, misplaced boolean").withColumnRenamed("id", id)
