"""Chat turns recovered from plain transcripts with a hidden Markov model.

The hidden state of a line is its speaker's role and whether the line opens a
turn.  What can be seen is the speaker marker at its start, if any, whether a
blank line stands before it, and how long it is.  The Viterbi algorithm finds
the most probable roles of all lines together, so that turns without a marker
get the role that fits their surroundings.  The turns are then written in one
canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

ROLES = ("system", "user", "assistant")
#: Names that open a turn, by role.
SPEAKERS = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "model", "answer", "a"),
}
_ROLE_OF = {name: ROLES.index(role) for role, names in SPEAKERS.items() for name in names}
MARKER = re.compile(
    r"^\s*(?:#+\s*|\*\*|\[|<\|?)?(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True)) + r")(?:\*\*:|:\*\*|\|?>|\]:?|\s*:)\s*", re.IGNORECASE
)

# States 0 to 2 open a turn of a role, 3 to 5 continue it.
#: How probable each role is for the first turn, and for the turn after one of a role.
FIRST = np.array([0.35, 0.60, 0.05])
NEXT = np.array([[0.02, 0.90, 0.08], [0.01, 0.04, 0.95], [0.01, 0.95, 0.04]])
#: Chance that a turn goes on after a line, by role.
GOES_ON = np.array([0.3, 0.3, 0.7])
#: Chance of a marker on the line that opens a turn, and inside of one.
MARKED, MARKED_INSIDE = 0.7, 0.001
#: Chance that a marker names another role.
WRONG_MARKER = 0.001
#: Chance of a blank line before a turn, and before a line inside of one.
BLANK_BEFORE, BLANK_INSIDE = 0.9, 0.05
#: Mean and deviation of the natural logarithm of a line's length, by role.
LENGTH = np.array([[4.6, 0.8], [4.5, 0.9], [5.3, 1.0]])


def _transitions() -> np.ndarray:
    table = np.zeros((6, 6))
    for role in range(3):
        for state in (role, role + 3):
            table[state, :3] = (1 - GOES_ON[role]) * NEXT[role]
            table[state, role + 3] = GOES_ON[role]
    with np.errstate(divide="ignore"):
        return np.log(table)


def _seen(named: int | None, blank: bool, length: int) -> np.ndarray:
    """Log probability of a line's features in each state."""
    if named is None:
        marker = np.repeat([1 - MARKED, 1 - MARKED_INSIDE], 3)
    else:
        right = np.where(np.arange(3) == named, 1 - 2 * WRONG_MARKER, WRONG_MARKER)
        marker = np.concatenate([MARKED * right, MARKED_INSIDE * right])
    before = np.repeat([BLANK_BEFORE, BLANK_INSIDE] if blank else [1 - BLANK_BEFORE, 1 - BLANK_INSIDE], 3)
    size = -0.5 * ((np.log(length + 1) - LENGTH[:, 0]) / LENGTH[:, 1]) ** 2 - np.log(LENGTH[:, 1])
    return np.log(marker * before) + np.tile(size, 2)


def parse_transcript(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn; blank lines at a turn's ends and its marker are dropped."""
    lines = text.split("\n")
    filled = [at for at, line in enumerate(lines) if line.strip()]
    if not filled:
        return []
    moves, found = _transitions(), [MARKER.match(lines[at]) for at in filled]
    score, back = None, []
    for k, at in enumerate(filled):
        named = _ROLE_OF[found[k][1].lower()] if found[k] else None
        here = _seen(named, k == 0 or filled[k - 1] < at - 1, len(lines[at]))
        if score is None:
            score = np.concatenate([np.log(FIRST), np.full(3, -np.inf)]) + here
            continue
        ways = score[:, None] + moves
        back.append(ways.argmax(axis=0))
        score = ways.max(axis=0) + here
    states = [int(score.argmax())]
    for step in reversed(back):
        states.append(int(step[states[-1]]))
    states.reverse()

    opened = [k for k, state in enumerate(states) if state < 3]
    turns = []
    for k, after in zip(opened, [*opened[1:], len(filled)], strict=True):
        body = lines[filled[k] : filled[after - 1] + 1]
        if found[k]:
            body[0] = body[0][found[k].end() :]
        turns.append((ROLES[states[k]], "\n".join(body).strip("\n")))
    return turns


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form: every turn between `<|role|>` and `<|end|>`.

    A text that holds such a mark gets a space in it, so no turn can pose as another.
    """
    return "".join(f"<|{role}|>\n{body.replace('<|', '< |')}\n<|end|>\n" for role, body in turns)


def format_chats(transcripts: DataFrame, text_col: str = "transcript") -> DataFrame:
    """Add turns (role and text) and chat (the canonical text) to every transcript.

    Null, empty and blank transcripts have no turns and an empty chat.  Columns
    of these names are replaced, all others stay.
    """
    transcripts = transcripts.drop("turns", "chat")
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [parse_transcript(text.as_py() or "") for text in batch.column(text_col)]
            turns = pa.array([[{"role": role, "text": body} for role, body in turns] for turns in found], kind)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, turns, pa.array(map(render, found), pa.string())], [*batch.schema.names, "turns", "chat"]
            )

    turn = StructType([StructField("role", StringType()), StructField("text", StringType())])
    return transcripts.mapInArrow(
        formatted, StructType([*transcripts.schema.fields, StructField("turns", ArrayType(turn)), StructField("chat", StringType())])
    )
