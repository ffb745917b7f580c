"""Chat formatting: recover who speaks in a transcript, then render canonical turns.

A hidden Markov model runs over the lines of a conversation. Its states are the roles. A turn's first
line shows the turn's own role column, how long the turn is and whether it ends with a question. Any
line may begin with a name ("User:"). Whether that is a speaker's or part of the text ("Model: X200")
is weighed by how the text opens, how the corpus uses the name, and how roles follow each other.
Viterbi's algorithm finds the likeliest roles, also where names are missing or wrong.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import loaded, share

ROLES = ("system", "user", "assistant")
#: Names that speakers go by in transcripts, by role.
MARKERS = {
    "system": "system", "instructions": "system",
    "user": "user", "human": "user", "customer": "user", "question": "user", "prompter": "user", "q": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "agent": "assistant", "answer": "assistant",
    "gpt": "assistant", "model": "assistant", "a": "assistant",
}
_NAME = r"(?i)^[\s>#*\[<|]*(" + "|".join(sorted(MARKERS, key=len, reverse=True)) + r")\b[\s\]>|*]*:"
_MARKER = re.compile(_NAME + r"[\s*]*")
#: How sure the role column is, and the odds that a name is a speaker's where nothing is known of it.
TRUST, ODDS = 0.999, 4.0
#: What the odds are multiplied by in a text that opens with a speaker's name, and in any other text.
OPENED, UNOPENED = 20.0, 0.02
SEGMENT = 256


@dataclass
class Line:
    """What a line shows: a turn's first line has a shape and perhaps a given role; any may begin with a name."""

    text: str
    turn: int | None
    start: bool
    shape: int = 0
    given: str | None = None
    named: str | None = None
    sure: float = 0.0
    rest: str = ""


@dataclass
class SpeakerModel:
    """Log probabilities: ``first`` and ``follows`` for the roles of turns, ``shape`` for the features of turns by role.

    ``odds`` says for names seen in the corpus how much likelier they are a speaker's than part of a text.
    """

    first: np.ndarray
    follows: np.ndarray
    shape: np.ndarray
    odds: dict[str, float] = field(default_factory=dict)

    def roles(self, lines: list[Line]) -> list[tuple[str, bool]]:
        """The likeliest role of each line, and whether its name is a speaker's; of equal ones, the first in ``ROLES``."""
        again = np.maximum(self.follows, np.where(np.eye(3, dtype=bool), np.log(0.2), -np.inf))
        back = np.tile(np.arange(3, dtype=np.int8), (len(lines), 1))
        spoken = np.zeros((len(lines), 3), bool)
        score = self.first
        for k, line in enumerate(lines):
            named = np.array(ROLES) == line.named
            if line.start:
                if k:
                    ways = score[:, None] + self.follows
                    back[k], score = ways.argmax(axis=0), ways.max(axis=0)
                score = score + self.shape[:, line.shape]
                if line.given:
                    score = score + np.log(np.where(np.array(ROLES) == line.given, TRUST, (1 - TRUST) / 2))
                if line.named:
                    score = score + np.log(np.where(named, line.sure, (1 - line.sure) / 2))
                    spoken[k] = named
            elif line.named:
                role = ROLES.index(line.named)
                ways = score + again[:, role] + np.log(line.sure)
                score = score + np.log(1 - line.sure)
                if ways.max() > score[role]:
                    back[k, role], score[role], spoken[k, role] = ways.argmax(), ways.max(), True
        state = int(score.argmax())
        found = []
        for k in range(len(lines) - 1, -1, -1):
            found.append((ROLES[state], bool(spoken[k, state])))
            state = back[k, state]
        return found[::-1]


def _marker_role(name: str | None) -> str | None:
    return MARKERS.get((name or "").strip().lower())


def _shape(text: str) -> int:
    return (len(text) > 80) + (len(text) > 300) + 3 * text.rstrip(" ").endswith("?")


def fit(turns: DataFrame) -> SpeakerModel:
    """Count, over all conversations, how roles begin, follow each other and shape their lines."""
    length = F.length("text")
    shape = (length > 80).cast("int") + (length > 300).cast("int") + 3 * F.rtrim("text").endswith("?").cast("int")
    known = turns.where(F.col("role").isin(*ROLES)).select("conv_id", "turn", "role", shape.alias("shape"))
    later = known.select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("role").alias("next")).distinct()
    first, follows, shapes = np.ones(3), np.ones((3, 3)), np.ones((3, 6))
    for row in known.groupBy("role", (F.col("turn") == 0).alias("start"), "shape").count().collect():
        role = ROLES.index(row["role"])
        first[role] += row["count"] if row["start"] else 0
        shapes[role, row["shape"] or 0] += row["count"]
    pairs = known.select("conv_id", "turn", "role").distinct().join(later, ["conv_id", "turn"])
    for row in pairs.groupBy("role", "next").count().collect():
        follows[ROLES.index(row["role"]), ROLES.index(row["next"])] += row["count"]
    # In turns with a known role, a name is a speaker's if it opens the turn and agrees; elsewhere it is part of the text.
    name = F.lower(F.regexp_extract("line", _NAME, 1)).alias("name")
    names = turns.where(F.col("role").isin(*ROLES)).select("role", F.posexplode(F.split("text", "\n")).alias("at", "line")) \
        .groupBy("role", (F.col("at") == 0).alias("opens"), name).count().where("name <> ''").collect()
    speaker, text = dict.fromkeys(MARKERS, ODDS), dict.fromkeys(MARKERS, 1.0)
    for row in names:
        (speaker if row["opens"] and MARKERS[row["name"]] == row["role"] else text)[row["name"]] += row["count"]
    odds = {name: speaker[name] / text[name] for name in MARKERS}
    return SpeakerModel(np.log(first / first.sum()), np.log(0.98 * follows / follows.sum(axis=1, keepdims=True) + 0.02 / 3),
                        np.log(shapes / shapes.sum(axis=1, keepdims=True)), odds)


def _lines(model: SpeakerModel, turn: dict) -> list[Line]:
    text, given = turn["text"] or "", _marker_role(turn["role"])
    lines, opened = [], None
    for k, line in enumerate(text.split("\n")):
        shown = Line(line, turn["turn"], k == 0, _shape(text) if k == 0 else 0, given if k == 0 else None)
        found = _MARKER.match(line)
        # With a given role, a single letter is an item of a list, not a speaker.
        if found and not (given and len(found[1]) == 1):
            name = found[1].lower()
            shown.named, shown.rest = MARKERS[name], line[found.end():]
            if opened is None:
                opened = given in (None, shown.named)
            odds = model.odds.get(name, ODDS) * (OPENED if opened else UNOPENED)
            shown.sure = min(odds / (1 + odds), TRUST)
        elif opened is None and line.strip():
            opened = False
        lines.append(shown)
    return lines


def parse_turns(model: SpeakerModel, turns: list[dict]) -> list[dict]:
    """Canonical turns of consecutive source turns: neighbouring lines of one speaker become one.

    Only names that are taken for a speaker's are left out of the text.
    """
    lines = [line for turn in turns for line in _lines(model, turn)]
    out: list[dict] = []
    for line, (role, spoken) in zip(lines, model.roles(lines)):
        text = line.rest if spoken else line.text
        if not line.start and out[-1]["role"] == role:
            out[-1]["text"] += "\n" + text
        else:
            out.append({"turn": line.turn, "part": 0 if line.start else out[-1]["part"] + 1, "role": role, "text": text})
    for turn in out:
        turn["text"] = turn["text"].strip()
        turn["rendered"] = f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n"
    return out


def format_turns(turns: DataFrame, model: SpeakerModel | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Canonical turns: ``conv_id``, ``turn``, ``part``, ``role``, ``text``, ``rendered``.

    A source turn in which several speakers are marked gives several parts. Null texts give an empty
    turn; a null or unknown role is recovered from the context; repeated turns stay, ordered by
    their text. Roles are decoded in stretches of 256 turn numbers, so even an endless conversation
    is spread over many tasks. Without a ``model``, one is learned from these turns. An empty table
    gives no rows. A row without ``conv_id`` is a conversation of its own. Other columns are ignored.
    """
    turns = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                         F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    shared = share(turns.sparkSession, model or fit(turns))
    kind = "array<struct<turn:long,part:int,role:string,text:string,rendered:string>>"
    arrow = pa.list_(pa.struct([("turn", pa.int64()), ("part", pa.int32()), ("role", pa.string()), ("text", pa.string()),
                                ("rendered", pa.string())]))

    @F.arrow_udf(kind)
    def parse(stretch: pa.Array) -> pa.Array:
        return pa.array([parse_turns(loaded(shared), x.as_py()) for x in stretch], arrow)

    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    stretches = turns.withColumn("alone", alone).groupBy("conv_id", "alone", F.floor(F.col("turn") / SEGMENT).alias("stretch")) \
        .agg(F.array_sort(F.collect_list(F.struct("turn", "text", "role"))).alias("turns"))
    return stretches.select("conv_id", F.explode(parse("turns")).alias("t")).select("conv_id", "t.*")
