"""Cheapest repair of conversations whose lines were lost, emptied, cut or repeated.

A sound conversation has an optional system line, then user and assistant lines by
turns, an assistant line last.  Each line is kept, given another role or deleted,
and empty lines may be inserted; the cheapest edits win, and of equally cheap ones
those whose initials come first in ASCII order.

What was said so far leaves a conversation in one of four states.  A line turns the
costs of reaching each state before it into those after it.  Costs carried forward
from the start and backward from the end meet at the middle line, where the state on
the cheapest way is chosen; each half is then solved alone.  No table of all lines
and states is kept, so the memory grows with the lines and not with lines times
states.  The same division works on blocks of lines: each is first reduced to the
costs between its four entry and four exit states, and once the states between the
blocks are chosen, the blocks are repaired apart from one another.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.session import materialize

REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
#: States: nothing said, only the system line, a user line last, an assistant line last.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: The state that a line's initial leads to from each state that allows it.
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Empty lines to insert after the last line, by the state it leaves.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: A line that has to go; others are their role's initial, or ``o``, as a capital if cut short.
GONE = "x"
#: Lines in a block, as a power of two.
BLOCK_BITS = 14

NEVER = 1 << 40
#: Cost of a way, and its place among equally long ways in ASCII order of their edits.
Way = tuple[int, int]
Ways = tuple[tuple[Way, ...], ...]


def _after_insert(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _edits_of(token: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cost and initials of the best edits at one line between each two states that have any."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state = start
        for inserted in range(3):
            ends = [(state, DELETE, "D")]
            if token != GONE:
                late = CUT_SHORT if token.isupper() else 0
                for edit, cost, initials in (("K", 0, token.lower()), ("R", REROLE, "ua")):
                    ends += [(NEXT[i][state], cost + late, edit) for i in initials if state in NEXT.get(i, {})]
            for end, cost, edit in ends:
                way = (cost + inserted * INSERT, "I" * inserted + edit)
                best[start, end] = min(best.get((start, end), way), way)
            state = _after_insert(state)
    return best


def _ways(edits: dict[tuple[int, int], tuple[int, str]]) -> Ways:
    order = sorted({text for _, text in edits.values()})
    cell = lambda way: (way[0], order.index(way[1])) if way else (NEVER, 0)
    return tuple(tuple(cell(edits.get((a, b))) for b in range(4)) for a in range(4))


EDITS = {token: _edits_of(token) for token in "suaoSUAO" + GONE}
STEPS = {token: _ways(edits) for token, edits in EDITS.items()}


@lru_cache(maxsize=1 << 16)
def joined(left: Ways, right: Ways) -> Ways:
    """Best ways through two stretches of lines, one after the other.

    Costs are counted from the cheapest.  Edits of a stretch end with those of its
    last line, and inserts stand before the line they precede, so of two different
    ways through the same lines neither is the other's beginning: comparing the
    first parts' places, then the second parts', compares the whole.
    """
    found = [[min((c + d, r, s) for (c, r), (d, s) in zip(row, column, strict=True)) for column in zip(*right, strict=True)] for row in left]
    least = min(way[0] for row in found for way in row)
    places = {parts: n for n, parts in enumerate(sorted({way[1:] for row in found for way in row if way[0] < NEVER}))}
    return tuple(tuple((way[0] - least, places[way[1:]]) if way[0] < NEVER else (NEVER, 0) for way in row) for row in found)


FROM = [tuple([tuple((0 if s == state else NEVER, 0) for s in range(4))]) for state in range(4)]
TO = [tuple(((0 if s == state else NEVER, 0),) for s in range(4)) for state in range(4)]
TO_END = tuple(((INSERT * len(ENDINGS[s]), len(ENDINGS[s])),) for s in range(4))


def states_between(steps: list[Ways], first: Ways, last: Ways) -> list[int]:
    """The state after each step on the best way from ``first`` to ``last``, found by halving."""
    half = len(steps) // 2 or 1
    before = reduce(joined, steps[:half], first)[0]
    after = reduce(lambda costs, step: joined(step, costs), reversed(steps[half:]), last)
    state = min(range(4), key=lambda s: (before[s][0] + after[s][0][0], before[s][1], after[s][0][1]))
    if len(steps) == 1:
        return [state]
    return states_between(steps[:half], first, TO[state]) + states_between(steps[half:], FROM[state], last)


def block_ways(tokens: str) -> Ways:
    """Best ways through a block between each two states."""
    return reduce(joined, [STEPS[t] for t in tokens])


def block_edits(tokens: str, start: int, end: int) -> list[tuple[int, str, list[str | None]]]:
    """For each line its edits' cost and initials, and the roles of what they leave; null is the line's own."""
    found = []
    for token, state in zip(tokens, states_between([STEPS[t] for t in tokens], FROM[start], TO[end]), strict=True):
        cost, edits = EDITS[token][start, state]
        found.append((cost, edits, _roles(start, state, edits)))
        start = state
    return found


def _roles(start: int, end: int, edits: str) -> list[str | None]:
    roles: list[str | None] = []
    for edit in edits:
        if edit == "I":
            start = _after_insert(start)
            roles.append(ROLES[start])
        elif edit != "D":
            roles.append(None if edit == "K" else ROLES[end])
    return roles


def _key(*columns: str) -> Column:
    """A digest of the columns' values, nulls included."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def _each(function: Callable[..., Any], returns: str, *columns: Column) -> Column:
    """Apply a function to each row's values."""

    def batch(*parts: pa.Array) -> pa.Array:
        return pa.array([function(*row) for row in zip(*(p.to_pylist() for p in parts), strict=True)], kind)

    kind = {"array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), EDITED: EDITED_ARROW}[returns]
    return F.arrow_udf(batch, returns)(*columns)


EDITED = "array<struct<cost:long,edits:string,roles:array<string>>>"
EDITED_ARROW = pa.list_(pa.struct([("cost", pa.int64()), ("edits", pa.string()), ("roles", pa.list_(pa.string()))]))


def _flat(ways: Ways) -> list[int]:
    return [n for row in ways for way in row for n in way]


def _states_of_blocks(blocks: list[list[int]]) -> list[int]:
    """The state before the first block and after each block."""
    steps = [tuple(tuple((b[8 * i + 2 * j], b[8 * i + 2 * j + 1]) for j in range(4)) for i in range(4)) for b in blocks]
    return [START, *states_between(steps, FROM[START], TO_END)]


def ordered_lines(rows: DataFrame) -> DataFrame:
    """One row for each different line of a conversation, with its ``place`` in the order of all lines.

    ``fault`` is ``blank`` (nothing but white space), ``duplicate`` (role and text
    came earlier) or ``truncated`` (the last character that is no white space is not
    ``.``, ``!`` or ``?``), whichever comes first, or null; ``copies`` counts the rows
    that are equal in all four columns.  All copies but the first are duplicates,
    unless they are blank.
    """
    text = F.coalesce("text", F.lit(" "))
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    fault = F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    lines = rows.withColumns({"line": _key("conv_id", "turn", "role", "text"), "said": _key("role", "text"), "fault": fault})
    lines = lines.groupBy("conv_id", "turn", "role", "line", "said", "fault").agg(F.count("*").alias("copies"))
    first = lines.groupBy("conv_id", "said").agg(F.min(F.struct("turn", "line")).alias("first")).select(F.col("first.line").alias("line"), F.lit(True).alias("new"))
    repeated = F.col("new").isNull() & ~F.col("fault").eqNullSafe("blank")
    lines = lines.join(first, "line", "left").withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault"))).drop("said", "new")
    order = ["conv_id", "turn", "role", "line"]
    lines = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(lines.withColumn("place", F.monotonically_increasing_id()), "conversation-lines")


def plan_repairs(rows: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, line by line.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out.  A null role or text counts as one space, and null ids form a conversation.
    Lines go by turn, nulls first; those of one turn by role, then in a fixed order.
    Costs: a new role 1, a deletion 2, an insertion 5, and 5 for a truncated line that
    stays.  Blank and duplicate lines have to go.

    Returns the columns of ``ordered_lines`` and ``cost``, ``edits`` (initials of keep,
    rerole, delete and insert, in order) and ``roles`` (of the lines that they leave,
    null where a line keeps its own).  An empty table gives an empty result.
    """
    lines = ordered_lines(rows)
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    token = F.when(F.col("fault").isNull(), initial).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(GONE)
    block = lines.groupBy("conv_id", F.shiftright("place", BLOCK_BITS)).agg(F.array_sort(F.collect_list(F.struct("place", token.alias("token")))).alias("lines"))
    tokens = F.array_join(F.col("lines.token"), "")
    block = materialize(block.select("conv_id", F.col("lines.place").alias("places"), tokens.alias("tokens")), "conversation-blocks")

    ways = _each(lambda t: _flat(block_ways(t)), "array<long>", F.col("tokens"))
    # A block of a conversation is one entry here; a conversation has one for 16,384 lines.
    blocks = F.array_sort(F.collect_list(F.struct(F.col("places")[0].alias("place"), ways.alias("ways"))))
    states = block.groupBy("conv_id").agg(blocks.alias("blocks"))
    states = states.withColumn("states", _each(_states_of_blocks, "array<int>", F.col("blocks.ways")))
    ends = F.transform("blocks.place", lambda place, i: F.struct(place.alias("place"), F.get("states", i).alias("start"), F.get("states", i + 1).alias("end"), (i == F.size("blocks") - 1).alias("last")))
    states = states.select(F.inline(ends))

    edited = block.withColumn("place", F.col("places")[0]).join(states, "place")
    edited = edited.withColumn("edited", _each(block_edits, EDITED, F.col("tokens"), F.col("start"), F.col("end")))
    final = F.when(F.col("last"), F.col("end"))
    edited = edited.select(F.posexplode(F.arrays_zip("places", "edited")).alias("n", "line"), F.size("places").alias("size"), final.alias("final"))
    edited = edited.select("line.places", "line.edited.*", F.when(F.col("n") == F.col("size") - 1, F.col("final")).alias("final"))

    # Further copies of a line are deleted, and the last line is followed by what the ending lacks.
    lacks = F.coalesce(*[F.when(F.col("final") == s, F.lit(text)) for s, text in ENDINGS.items()], F.lit(""))
    added = F.slice(F.array(F.lit("user"), F.lit("assistant")), 3 - F.greatest(F.length(lacks), F.lit(1)), F.length(lacks))
    planned = lines.join(edited.withColumnRenamed("places", "place"), "place")
    return planned.select(
        *lines.columns,
        (F.col("cost") + DELETE * (F.col("copies") - 1) + INSERT * F.length(lacks)).alias("cost"),
        F.concat("edits", F.repeat(F.lit("D"), (F.col("copies") - 1).cast("int")), lacks).alias("edits"),
        F.concat("roles", added).alias("roles"),
    )


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The plan of ``plan_repairs`` with the ``text`` of every line that stays; null for others."""
    planned = plan_repairs(rows)
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    texts = rows.select(_key("conv_id", "turn", "role", "text").alias("line"), "text")
    stays = planned.where("edits rlike '[KR]'").select("line").join(texts, "line").dropDuplicates(["line"])
    return planned.join(stays, "line", "left").drop("line")


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPORT = ", ".join(["conv_id {}", *[f"{c} long" for c in COUNTS], "audit string", "repaired_sha256 string"])


class _Report:
    """Figures of one conversation, taken line by line."""

    def __init__(self, conv_id: Any):
        self.conv_id, self.counts = conv_id, dict.fromkeys(COUNTS, 0)
        self.audit: list[str] = []
        self.digest, self.said = sha256(), False
        self.before, self.turns = "", (None, None, 0)

    def add(self, line: dict[str, Any]) -> None:
        counts, initial = self.counts, line["role"][:1]
        extra = line["copies"] - 1
        if line["fault"] == "blank" or line["fault"] == "duplicate":
            counts[line["fault"]] += extra + 1
        else:
            counts["truncated"] += line["fault"] == "truncated"
            counts["duplicate"] += extra
        counts["illegal"] += extra + (bool(self.audit) and self.before + initial not in ("su", "ua", "au"))
        self.before = initial
        low, high, different = self.turns
        if line["turn"] is not None and line["turn"] != high:
            self.turns = (line["turn"] if low is None else low, line["turn"], different + 1)
        counts["cost"] += line["cost"]
        self.audit.append(line["edits"])
        roles = iter(line["roles"])
        for edit in line["edits"].replace("D", ""):
            role, text = next(roles) or line["role"], "" if edit == "I" else line["text"]
            self.digest.update(f"{chr(10) * self.said}{role}:{text}".encode())
            self.said = True

    def row(self) -> dict[str, Any]:
        low, high, different = self.turns
        gaps = 0 if low is None else high - low + 1 - different
        return {"conv_id": self.conv_id, **self.counts, "gaps": gaps, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def report_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``: faults, cost, edits and a digest.

    ``gaps`` counts the turns missing between the first and the last, ``illegal`` the
    neighbouring lines whose roles cannot follow one another.  The digest is taken over
    ``role:text`` of the repaired lines, joined by newlines, so a conversation's lines
    pass one by one, in order, and are never held together.
    """
    schema = REPORT.format(dict(repaired.dtypes)["conv_id"])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for line in batch.to_pylist():
                if now is None or line["conv_id"] != now.conv_id:
                    done += [now.row()] if now else []
                    now = _Report(line["conv_id"])
                now.add(line)
            yield pa.RecordBatch.from_pylist(done, kinds(batch))
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], kinds(batch))

    def kinds(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema([batch.schema.field("conv_id"), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    lines = repaired.select("conv_id", "place", "turn", "role", "fault", "copies", "cost", "edits", "roles", "text")
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(report, schema)


def report_conversations(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """``report_repairs`` of ``rows`` for each different ``conv_id`` of ``conversations``.

    A conversation without rows has zeros, no edits and the digest of an empty string.
    """
    found = report_repairs(repair_conversations(rows)).withColumnRenamed("conv_id", "found")
    every = conversations.select("conv_id").distinct()
    every = every.join(found, F.col("conv_id").eqNullSafe(F.col("found")), "left").drop("found")
    return every.fillna(0, COUNTS).fillna({"audit": "", "repaired_sha256": sha256().hexdigest()})
