"""Repair of conversations whose turns don't alternate or whose texts are broken.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, ending with the assistant. Each row gets one letter for its role and
fault; a conversation's letters are its signature. Signatures are read from the
end into an automaton whose nodes are endings, so conversations that end alike
share nodes. Each node holds, for every state of the grammar, the cheapest way to
mend what follows. It is worked out once for all conversations with that ending,
since sorting by the reversed signature brings them together. The edits are then
read off the nodes from the first row on and applied to the rows.

A row's first fault counts: blank (nothing but white space), duplicate (role and
text seen earlier in the conversation), or truncated (no final ``.``, ``!`` or ``?``).
Keeping a row costs 0, changing its role to user or assistant 1, deleting it 2 and
inserting an empty turn 5. Blank and duplicate rows must go; keeping a truncated one
costs 5 more. Of equally cheap repairs, that whose edits' initials come first in
ASCII order is taken.

Rows are ordered by turn, nulls first, then by role and text. Null roles and texts
count as one space. Rows with a null conv_id form one conversation. Other columns
are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.llm.frames import stored

WHITE = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ALTERNATING = {"su", "ua", "au"}
# States of the grammar: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": {START: SYSTEM}, "u": dict.fromkeys((START, SYSTEM, ASSISTANT), USER), "a": {USER: ASSISTANT}}
# The state after a turn of whichever of user and assistant is due.
DUE = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
MUST_GO = "bd"  # letters of blank and duplicate rows

SIGNATURE_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signature string"
)
EDITS_SCHEMA = f"{SIGNATURE_SCHEMA}, cost long, audit string"
REPAIRED_SCHEMA = "conv_id long, position long, turn long, role string, text string"

Node = tuple[tuple[int, str], ...]  # cost and first edit of the cheapest repair, for each state


def _ordered(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, and what orders rows of one turn."""
    plain = rows.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    return plain.withColumns({"head": F.substring("text", 1, 32), "digest": F.unhex(F.md5("text"))})


ORDER = ["conv_id", "turn", "role", "head", "digest"]


def _fault() -> Column:
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    return F.when(F.col("last") == "", "b").when(seen, "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise("")


def signatures(rows: DataFrame) -> DataFrame:
    """One row per conversation: its signature, the number of rows with each fault,
    of neighbours whose roles don't alternate, and of turns missing in its range.

    Only digests of the texts are shuffled. Each conversation streams through one
    task, which keeps two letters of every row.
    """
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    initial = F.substring("role", 1, 1)
    short = _ordered(rows).withColumn("last", last).drop("text").repartition("conv_id")
    letters = short.withColumn("fault", _fault()).sortWithinPartitions(*ORDER)
    letters = letters.select("conv_id", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("role"), "fault")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pa.schema([(c, pa.string() if c == "signature" else pa.int64()) for c in _names(SIGNATURE_SCHEMA)])
        current, one = None, None
        for batch in batches:
            done = []
            for conv, turn, role, fault in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if one is None or conv != current:
                    if one is not None:
                        done.append(one.row(current))
                    current, one = conv, _Signature()
                one.add(turn, role, fault)
            yield pa.RecordBatch.from_pylist(done, found)
        if one is not None:
            yield pa.RecordBatch.from_pylist([one.row(current)], found)

    return letters.mapInArrow(read, SIGNATURE_SCHEMA)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


class _Signature:
    """Letters and counts of one conversation, added in the order of its rows."""

    def __init__(self) -> None:
        self.letters = bytearray()
        self.illegal = self.turns = 0
        self.faults = dict.fromkeys("bdt", 0)
        self.role = self.first = self.last = None

    def add(self, turn: int | None, role: str, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        self.illegal += self.role is not None and self.role + role not in ALTERNATING
        self.role = role
        if fault:
            self.faults[fault] += 1
        self.letters += (fault if fault in ("b", "d") else role.upper() if fault else role).encode()

    def row(self, conv_id: int | None) -> dict:
        return {
            "conv_id": conv_id,
            "gaps": 0 if self.first is None else self.last - self.first + 1 - self.turns,
            "blank": self.faults["b"], "duplicate": self.faults["d"], "truncated": self.faults["t"],
            "illegal": self.illegal, "signature": self.letters.decode(),
        }


def _with_insertions(node: list[tuple[int, str]]) -> Node:
    """Allow turns to be inserted before what ``node`` repairs."""
    best = node
    for _ in range(3):  # no repair inserts more than two turns in a row
        best = [min(node[s], (best[DUE[s]][0] + INSERT_COST, INSERT)) for s in range(4)]
    return tuple(best)


NEVER = (1 << 60, "~")
END = _with_insertions([(0, ""), NEVER, NEVER, (0, "")])


def _node(letter: str, after: Node) -> Node:
    """The node of an ending that starts with ``letter`` and goes on as ``after``."""
    role, kept = letter.lower(), TRUNCATED_COST if letter.isupper() else 0
    node = []
    for state in range(4):
        ways = [(after[state][0] + DELETE_COST, DELETE)]
        if letter not in MUST_GO:
            ways.append((after[DUE[state]][0] + REROLE_COST + kept, REROLE))
            if state in AFTER.get(role, ()):
                ways.append((after[AFTER[role][state]][0] + kept, KEEP))
        node.append(min(ways))
    return _with_insertions(node)


class EndingAutomaton:
    """Nodes of the endings of the last signature read, the shortest first."""

    def __init__(self) -> None:
        self.ending = ""
        self.nodes: list[Node] = [END]

    def read(self, ending: str) -> tuple[int, str]:
        """Cost and edits of the signature that is ``ending`` reversed; builds only nodes that the last one lacks."""
        shared = _common(self.ending, ending)
        del self.nodes[shared + 1 :]
        for letter in ending[shared:]:
            self.nodes.append(_node(letter, self.nodes[-1]))
        self.ending = ending
        edits, state = [], START
        for at in range(len(ending), -1, -1):
            while (edit := self.nodes[at][state][1]) == INSERT:
                edits.append(edit)
                state = DUE[state]
            if edit:
                edits.append(edit)
                state = _next_state(state, edit, ending[at - 1].lower())
        return self.nodes[-1][START][0], "".join(edits)


def _next_state(state: int, edit: str, role: str) -> int:
    return state if edit == DELETE else AFTER[role][state] if edit == KEEP else DUE[state]


def _common(a: str, b: str) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def cheapest_edits(found: DataFrame) -> DataFrame:
    """Add cost and audit, the initials of the cheapest edits, to rows of :func:`signatures`.

    Ranges are cut by ending and conversation, so that a signature that very many
    conversations share is spread over several tasks.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, last, answer = EndingAutomaton(), None, None
        for batch in batches:
            answers = []
            for ending in batch.column("ending").to_pylist():
                if ending != last:
                    last, answer = ending, automaton.read(ending)
                answers.append(answer)
            columns = [batch.column(c) for c in _names(SIGNATURE_SCHEMA)]
            columns += [pa.array([a[0] for a in answers], pa.int64()), pa.array([a[1] for a in answers], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, _names(EDITS_SCHEMA))

    ending = found.withColumn("ending", F.reverse("signature"))
    return ending.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending").mapInArrow(solve, EDITS_SCHEMA)


def apply_edits(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """The rows of the repaired conversations, numbered from 0, each conversation in
    order within one partition. Inserted turns have no turn number and an empty text.

    A conversation's edits travel as a row before its own rows, so a task holds the
    edits of one conversation and one batch of rows, however long it is.
    """
    body = _ordered(rows).withColumn("audit", F.lit(None).cast("string"))
    # Edits carry a flag that sorts before every row, those without a turn included.
    body = body.withColumn("is_row", F.lit(True))
    head = edits.select("conv_id", "audit", F.lit(False).alias("is_row"))
    both = body.unionByName(head, allowMissingColumns=True).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", "is_row", *ORDER[1:]).select("conv_id", "turn", "role", "text", "audit")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, position = None, "", 0, START, 0
        out: list[tuple] = []

        def insert() -> None:
            nonlocal at, state, position
            while audit[at : at + 1] == INSERT:
                state = DUE[state]
                out.append((conv, position, None, ROLES[state], ""))
                at, position = at + 1, position + 1

        for batch in batches:
            for key, turn, role, text, edits_of in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if edits_of is not None:
                    conv, audit, at, state, position = key, edits_of, 0, START, 0
                    insert()
                    continue
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    state = _next_state(state, edit, role[:1])
                    out.append((conv, position, turn, role if edit == KEEP else ROLES[state], text))
                    position += 1
                insert()
            yield _batch(out)
            out = []

    return both.mapInArrow(apply, REPAIRED_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], _names(REPAIRED_SCHEMA))


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report of each conversation with its edits, rows of the repaired conversations)."""
    found = stored(signatures(rows), "signatures")  # ranges are cut by sampling, which reads it twice
    report = stored(cheapest_edits(found), "edits")
    return report, apply_edits(rows, report)


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for rows of :func:`apply_edits` as it returns them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done = []
            for conv, position, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if position == 0:
                    if sha is not None:
                        done.append((current, sha.hexdigest()))
                    current, sha = conv, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            yield _digests(done)
        if sha is not None:
            yield _digests([(current, sha.hexdigest())])

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(digest, "conv_id long, sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"]
    )


def repair_report(rows: DataFrame) -> DataFrame:
    """Faults, cost, edits and digest of the repaired text of every conversation."""
    report, repaired = repair_conversations(rows)
    shas = text_digests(repaired).withColumnRenamed("conv_id", "conv")
    return report.join(shas, F.col("conv_id").eqNullSafe(F.col("conv")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
