"""Recovering chat turns from raw transcripts with a hidden Markov model over lines.

Each line of a transcript is in a hidden state: a role, and whether the line
opens a turn or continues it. What can be seen of a line is its speaker marker
(``User:``, ``### Response``, none), its length, its last character and
whether it follows an empty line. Start, transition and feature probabilities
are counted on transcripts whose roles are known; the Viterbi path then gives
the roles of any transcript, also where markers are missing, and the turns are
written in one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)  # role r opens a turn in state 2r and continues it in 2r + 1
SIZES = (128, 8, 5, 2)
MARKER = re.compile(r"\s*(?:#{2,}\s*([^\W\d_]+)\s*:?|[*<\[|]{0,3}([^\W\d_]+)[*>\]|]{0,3}\s*[:>])\s*")
TRAINING_ROWS = 20_000


def observe(lines: list[str]) -> np.ndarray:
    """Feature values of each line: hashed marker word (0: none), length class, last character class, after a gap."""
    out = np.zeros((len(lines), len(SIZES)), np.int64)
    for i, line in enumerate(lines):
        found = MARKER.match(line)
        if found:
            out[i, 0] = 1 + crc32((found[1] or found[2]).lower().encode()) % (SIZES[0] - 1)
        out[i, 1] = min(len(line).bit_length(), 14) // 2
        end = line.rstrip()[-1:]
        out[i, 2] = 0 if not end else 1 if end == "?" else 2 if end in ".!" else 3 if end == ":" else 4
        out[i, 3] = i > 0 and not lines[i - 1].strip()
    return out


@dataclass
class TurnModel:
    """Log probabilities: first state, next state, and each feature's values per state."""

    start: np.ndarray
    move: np.ndarray
    emit: list[np.ndarray]

    def states(self, lines: list[str]) -> np.ndarray:
        """The likeliest sequence of states (Viterbi)."""
        seen = observe(lines)
        fit = sum(self.emit[k][:, seen[:, k]] for k in range(len(SIZES))).T
        best = self.start + fit[0]
        back = np.zeros((len(lines), STATES), np.int64)
        for i in range(1, len(lines)):
            ways = best[:, None] + self.move
            back[i] = ways.argmax(axis=0)
            best = ways.max(axis=0) + fit[i]
        path = np.zeros(len(lines), np.int64)
        path[-1] = best.argmax()
        for i in range(len(lines) - 1, 0, -1):
            path[i - 1] = back[i, path[i]]
        return path

    def turns(self, text: str) -> list[dict[str, str]]:
        """Role and text of each turn, without speaker markers."""
        lines = text.split("\n")
        turns: list[tuple[int, list[str]]] = []
        for line, state in zip(lines, self.states(lines)):
            if state % 2 == 0 or not turns:
                found = MARKER.match(line)
                turns.append((state // 2, [line[found.end():] if found else line]))
            else:
                turns[-1][1].append(line)
        return [{"role": ROLES[r], "text": "\n".join(part).strip()} for r, part in turns]


def train(labelled: DataFrame, most_rows: int = TRAINING_ROWS) -> TurnModel:
    """Count a model on up to ``most_rows`` transcripts.

    ``labelled`` has transcript and line_states (array of int, one per line:
    twice the role's place in ``ROLES``, plus one where the line continues a
    turn, or -1 where the role is unknown; such lines are not counted). Rows where
    the two do not have the same length are left out. With no
    rows all sequences are equally likely but for the smoothing.
    """
    shapes = [(STATES,), (STATES, STATES), *((STATES, n) for n in SIZES)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [np.zeros(s) for s in shapes]
        for batch in batches:
            for text, states in zip(batch["transcript"], batch["line_states"]):
                lines = text.split("\n") if text else []
                if states is None or len(lines) != len(states) or not lines:
                    continue
                states, seen = np.asarray(states, np.int64), observe(lines)
                known = states >= 0
                totals[0][states[:1][known[:1]]] += 1
                both = known[:-1] & known[1:]
                np.add.at(totals[1], (states[:-1][both], states[1:][both]), 1)
                for k in range(len(SIZES)):
                    np.add.at(totals[2 + k], (states[known], seen[known, k]), 1)
        flat = np.concatenate([t.ravel() for t in totals])
        yield pd.DataFrame({"place": np.arange(len(flat)), "n": flat})

    picked = (labelled.select("transcript", "line_states").where("transcript is not null")
              .orderBy(F.xxhash64("transcript"), "transcript").limit(most_rows) if most_rows else labelled)
    sums = (picked.mapInPandas(count, "place int, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    flat = np.zeros(sum(int(np.prod(s)) for s in shapes))
    flat[sums["place"].to_numpy(np.int64)] = sums["n"].to_numpy()
    parts, at = [], 0
    for shape in shapes:
        size = int(np.prod(shape))
        part = flat[at:at + size].reshape(shape) + 0.1
        parts.append(np.log(part / part.sum(axis=-1, keepdims=True)))
        at += size
    return TurnModel(parts[0], parts[1], parts[2:])


def render(turns: list[dict[str, str]]) -> str:
    """Turns in canonical form: a role line, the text and an end mark for each."""
    return "".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in turns)


def parse(transcripts: DataFrame, model: TurnModel, keys: list[str]) -> DataFrame:
    """``keys``, turns (array of role and text) and rendered for every row of ``transcripts``.

    A NULL or empty transcript has no turns and renders as an empty text.
    Repeated rows each give a row; other columns are ignored.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [shared.value.turns(t) if t else [] for t in batch["_transcript"]]
            yield batch[keys].assign(turns=turns, rendered=[render(t) for t in turns])

    fields = ", ".join(f"`{k}` {transcripts.schema[k].dataType.simpleString()}" for k in keys)
    return transcripts.select(*keys, F.col("transcript").alias("_transcript")).mapInPandas(
        run, f"{fields}, turns array<struct<role: string, text: string>>, rendered string")
