"""Repair the order of roles in conversations with the cheapest edits.

A repaired conversation is an optional system turn and then pairs of a user's
and an assistant's turn. Which edits are cheapest is a Viterbi search backwards
over four states, the role written last. Conversations of any length are
searched in sections of ``SECTION`` turns, all at once: a section starts from costs
that are guessed, those of a conversation's end. Costs that differ only by a
constant lead to the same edits, and usually a section soon forgets where it
started. In further passes every section is run again from the costs that others
ended with, until none ends with costs that are new but for a constant. Then the
sections' costs are put together from the end to the start, and the edits are
read off forwards, again in all sections at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.places import with_places
from casebook.llm.scratch import saved

SECTION = 4096
WHITE_SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
DELETE, RENAME, INSERT, LEFT_TRUNCATED = 4, 3, 3, 3

# States: nothing written yet, or the role written last.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that has to follow, and those that a turn may keep.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
# What it costs to end in each state.
END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, ...]


def edits_of(state: int, role: str, fault: str) -> list[tuple[str, int, int]]:
    """The edits that deal with a turn: letter, cost and state afterwards."""
    edits = [("D", DELETE, state)]
    if fault not in (BLANK, DUPLICATE):
        more = LEFT_TRUNCATED if fault == TRUNCATED else 0
        if (state, role) in KEPT:
            edits.append(("K", more, KEPT[state, role]))
        edits.append(("R", RENAME + more, NEXT[state]))
    return edits


@cache
def before(after: Costs, role: str, fault: str) -> Costs:
    """The costs from before a turn on, by state, given those from after it on."""
    costs = [min(cost + after[to] for _, cost, to in edits_of(state, role, fault)) for state in range(4)]
    for _ in range(2):  # a third insertion would lead back to the same state
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def relative(costs: Costs) -> tuple[Costs, int]:
    """Costs above the least one, and that one."""
    return tuple(cost - min(costs) for cost in costs), min(costs)


@cache
def choice(after: Costs, role: str, fault: str, state: int) -> tuple[str, int]:
    """The cheapest letters up to and with a turn's own edit, least in ASCII order, and the state afterwards."""
    costs, letters = before(after, role, fault), ""
    while True:
        ways = [(letter, to, cost + after[to]) for letter, cost, to in edits_of(state, role, fault)]
        ways.append(("I", NEXT[state], INSERT + costs[NEXT[state]]))
        letter, to = min((letter, to) for letter, to, cost in ways if cost == costs[state])
        letters, state = letters + letter, to
        if letter != "I":
            return letters, state


def section_costs(roles: str, faults: str, starts: list[Costs]) -> list[tuple[Costs, Costs, int]]:
    """For each of ``starts``, costs from after the section on, those from before it on and the constant to add."""
    runs = {start: (start, 0) for start in starts}
    for role, fault in zip(reversed(roles), reversed(faults)):
        # Runs whose costs have come to differ by a constant go on as one.
        moved = {costs: relative(before(costs, role, fault)) for costs in {costs for costs, _ in runs.values()}}
        runs = {start: (moved[costs][0], total + moved[costs][1]) for start, (costs, total) in runs.items()}
    return [(start, *run) for start, run in runs.items()]


def section_edits(roles: str, faults: str, after: Costs, last: bool) -> list[tuple[str, int]]:
    """For each state before the section, the edits of its turns and the state after it."""
    costs = [tuple(after)]
    for role, fault in zip(reversed(roles), reversed(faults)):
        costs.append(relative(before(costs[-1], role, fault))[0])
    found = []
    for state in range(4):
        letters = []
        for i, (role, fault) in enumerate(zip(roles, faults)):
            own, state = choice(costs[-2 - i], role, fault, state)
            letters.append(own)
        if last:
            missing = END[state] // INSERT
            letters.append("I" * missing)
        found.append(("".join(letters), state))
    return found


def backward(sections: list) -> tuple[int, list[Costs]]:
    """A conversation's total cost and the costs from after each section on."""
    costs, total, after = END, 0, []
    for section in reversed(sections):
        after.append(costs)
        reached, more = next((tuple(r["reached"]), r["more"]) for r in section["runs"] if tuple(r["start"]) == costs)
        costs, total = reached, total + more
    return total + costs[START], after[::-1]


def forward(sections: list) -> list[tuple[int, str]]:
    """The state before each section and the section's edits."""
    state, found = START, []
    for section in sections:
        letters, to = section["edits"][state]
        found.append((state, letters))
        state = to
    return found


def written(state: int, roles: str, letters: str) -> list[tuple[int | None, str | None]]:
    """The turns that a section's edits leave: which of its turns (none if inserted), and the new role if it changes."""
    turns, at = [], 0
    for letter in letters:
        if letter != "D":
            state = KEPT[state, roles[at]] if letter == "K" else NEXT[state]
            turns.append((None if letter == "I" else at, None if letter == "K" else NAMES[state]))
        at += letter != "I"
    return turns


def faults_of(rows: DataFrame) -> DataFrame:
    """``rows`` with the first letter of the role and the turn's first fault."""
    first = rows.groupBy("conversation", "role", F.sha2("text", 256).alias("digest")).agg(F.min("place").alias("place"))
    first = first.select(F.struct("conversation", "place").alias("seen"))
    # Joined by place, since one text may repeat in a large part of all turns.
    marked = rows.join(first, F.struct("conversation", "place") == F.col("seen"), "left")
    spoken = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(spoken == "", BLANK).when(F.col("seen").isNull(), DUPLICATE)
             .when(~F.substring(spoken, -1, 1).isin(*".!?"), TRUNCATED).otherwise(SOUND))
    initial = F.substring("role", 1, 1)
    return marked.withColumns({"initial": F.when(initial.isin(*"sua"), initial).otherwise("-"), "fault": fault})


def in_sections(rows: DataFrame) -> DataFrame:
    """A row for every section of a conversation, with a letter for each turn's role and fault."""
    section = F.floor(F.col("place") / SECTION).alias("section")
    grouped = rows.groupBy("conversation", section).agg(
        F.sort_array(F.collect_list(F.struct("place", "initial", "fault", "turn"))).alias("own"))
    numbers = F.array_compact(F.col("own.turn"))
    return grouped.select(
        "conversation", "section", F.array_join("own.initial", "").alias("roles"),
        F.array_join("own.fault", "").alias("faults"), F.array_min(numbers).alias("low"),
        F.array_max(numbers).alias("high"), F.size(F.array_distinct(numbers)).alias("numbers"))


def with_costs(sections: DataFrame) -> DataFrame:
    """Sections with ``runs``: from each of the costs that may follow a section, the costs before it."""
    def run_from(starts: list[Costs]):
        return F.udf(lambda roles, faults: section_costs(roles, faults, starts),
                     "array<struct<start:array<int>,reached:array<int>,more:long>>", useArrow=True)

    starts = [END]
    while True:
        run = run_from(list(starts))
        runs = saved(sections.withColumn("runs", run("roles", "faults")), "turn-costs")
        # These are a few small numbers each, so there are few different ones, whatever the number of sections.
        reached = runs.filter("section > 0").select(F.explode("runs.reached")).distinct().collect()
        new = {tuple(r[0]) for r in reached} - set(starts)
        if not new:
            return runs
        starts += sorted(new)


class Repair(NamedTuple):
    """What was wrong with each conversation, and the turns of the repaired ones."""

    conversations: DataFrame
    turns: DataFrame


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
           text: str = "text") -> Repair:
    """Find and mend faults in the structure of conversations.

    Turns go by number, those without one first and those with equal numbers
    by speaker and text. A null speaker or text counts as one space. A turn's
    first fault counts: it is blank, a duplicate of an earlier turn of the
    conversation, or truncated (its last visible character is none of ``.!?``).
    Blank and duplicate turns are deleted. Other edits keep a turn (``K``), delete
    it (``D``), give it the role of user or assistant (``R``) or insert an empty turn (``I``).

    ``conversations`` has ``conversation``, ``gaps`` (numbers missing between the first
    and last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring turns whose
    roles can't follow each other), ``cost`` and ``audit``, the edits' letters in order.
    Of equally cheap audits the least in ASCII order is taken. ``turns`` has
    ``conversation``, ``position`` (ascending, with gaps), ``role`` and ``text``. A null
    conversation is one of its own; an empty table gives two empty ones.
    An audit is a single value, so it takes a letter of memory for every turn.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(speaker), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    rows = saved(with_places(rows, ["conversation"], ["turn", "role", "text"], "turns"), "placed-turns")
    runs = with_costs(saved(in_sections(faults_of(rows)), "turn-sections"))
    whole = runs.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct(
        "section", "roles", "faults", "low", "high", "numbers", "runs"))).alias("own"))
    back = F.udf(backward, "cost long, after array<array<int>>", useArrow=True)
    costs = saved(whole.withColumn("back", back("own")), "turn-paths")
    paths = costs.select("conversation", F.posexplode("own"), F.col("back.after"), F.size("own").alias("sections"))
    edits = F.udf(section_edits, "array<struct<letters:string,state:int>>", useArrow=True)
    paths = paths.select("conversation", F.col("pos"), edits(
        "col.roles", "col.faults", F.col("after")[F.col("pos")], F.col("pos") + 1 == F.col("sections")).alias("edits"))
    read = F.udf(forward, "array<struct<state:int,letters:string>>", useArrow=True)
    chosen = paths.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("pos", "edits"))).alias("edits")).select(
        F.struct("conversation").alias("of"), read("edits").alias("chosen"))
    audits = saved(costs.join(chosen, F.struct("conversation") == F.col("of")), "turn-audits")
    return Repair(_summary(audits), _repaired(audits, rows))


def _summary(audits: DataFrame) -> DataFrame:
    roles, faults = F.array_join("own.roles", ""), F.array_join("own.faults", "")

    def times(text, part):
        return F.length(text) - F.length(F.replace(text, F.lit(part), F.lit(part[1:])))

    joined = F.size(F.filter(F.sequence(F.lit(1), F.size("own")), lambda i: (i > 1) & (
        F.get("own.low", i - 1) == F.get("own.high", i - 2))))
    numbers = F.aggregate("own.numbers", F.lit(0).cast("long"), lambda a, b: a + b) - joined
    gaps = F.array_max("own.high") - F.array_min("own.low") + 1 - numbers
    legal = sum((times(roles, pair) for pair in ("su", "ua", "au")), F.lit(0))
    return audits.select(
        "conversation", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *(times(faults, mark).cast("long").alias(name) for name, mark in
          (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))),
        (F.length(roles) - 1 - legal).cast("long").alias("illegal"), F.col("back.cost").alias("cost"),
        F.array_join("chosen.letters", "").alias("audit"))


def _repaired(audits: DataFrame, rows: DataFrame) -> DataFrame:
    left = F.udf(written, "array<struct<at:int,role:string>>", useArrow=True)
    sections = audits.select("conversation", F.posexplode(F.arrays_zip("own.roles", "chosen")).alias("section", "own"))
    turns = sections.select("conversation", "section", F.posexplode(left(
        "own.chosen.state", "own.roles", "own.chosen.letters")).alias("step", "own"))
    turns = turns.select(
        F.struct("conversation", (F.col("section").cast("long") * SECTION + F.col("own.at")).alias("place")).alias("of"),
        # No section has more turns than three for each of its own and two at the end.
        (F.col("section").cast("long") * 4 * SECTION + F.col("step")).alias("position"), F.col("own.role").alias("new"))
    return turns.join(rows, F.struct("conversation", "place") == F.col("of"), "left").select(
        F.col("of.conversation").alias("conversation"), "position", F.coalesce("new", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """Each conversation's ``sha256`` of its turns as lines ``role:text``, taken turn by turn in little memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        rows = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
        schema = pa.schema([first.schema.field("conversation"), ("sha256", pa.string())])
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256()
            for i, (_, _, role, text) in enumerate(own):
                digest.update(("\n" * (i > 0) + f"{role}:{text}").encode())
            yield pa.RecordBatch.from_pylist([{"conversation": conversation, "sha256": digest.hexdigest()}], schema)

    kind = turns.schema["conversation"].dataType.simpleString()
    return (turns.select("conversation", "position", "role", "text").repartition("conversation")
            .sortWithinPartitions("conversation", "position").mapInArrow(run, f"conversation {kind}, sha256 string"))
