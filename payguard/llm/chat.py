"""Conversations as training texts with a loss mask, cut into windows of a token budget.

Running sums of turn lengths choose where a window ends, always between turns. Every window starts
with the conversation's system turn and repeats a little of the turns before it, so that the model
sees what it answers; repeated turns are masked, so each answer is learnt once.

Template: ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. Inside roles
and texts ``<|`` becomes ``<\\|``, and where backslashes already stand between the two characters, one
more is added, so the original can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512
START, END = "<|im_start|>", "<|im_end|>\n"
LEARNT_ROLE = "assistant"

_WINDOWS = "conv_id long, window long, text string, loss array<struct<start: long, end: long>>, repeated_turns int, n_tokens long"
_READ = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: Column, text: Column) -> tuple[Column, Column]:
    """The two parts of a turn in the template: what stands before its text, and the rest."""
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("<|n|>")), F.lit("\n"))
    return head, F.concat(escape(text), F.lit(END))


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted window."""
    return [(unescape(r.replace("<|n|>", "\n")), unescape(t)) for r, t in _TURN.findall(formatted)]


class _Window:
    """Turns gathered for the next window of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.number, self.system = conv_id, 0, None
        self.turns, self.repeated, self.tokens = [], 0, 0

    def row(self) -> dict:
        at, spans = 0, []
        for i, (role, formatted, start, end, _) in enumerate(self.turns):
            if i >= self.repeated and role == LEARNT_ROLE:
                spans.append({"start": at + start, "end": at + end})
            at += len(formatted)
        text = "".join(t[1] for t in self.turns)
        return {
            "conv_id": self.conv_id, "window": self.number, "text": text, "loss": spans,
            "repeated_turns": self.repeated, "n_tokens": self.tokens,
        }

    def restart(self, budget: int) -> None:
        """Begin the next window with the system turn and the latest turns that fit the history."""
        kept, spent = [], 0
        for turn in reversed(self.turns):
            if turn is self.system or spent + turn[4] > budget:
                break
            kept.append(turn)
            spent += turn[4]
        self.turns = ([self.system] if self.system else []) + kept[::-1]
        self.number, self.repeated = self.number + 1, len(self.turns)
        self.tokens = sum(t[4] for t in self.turns)


def format_conversations(
    turns: DataFrame, token_count: Callable[[Column], Column], window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS
) -> DataFrame:
    """Windows of the conversations in ``turns`` (conv_id, turn, role, text), in order.

    One row per window: (conv_id, window, text, loss, repeated_turns, n_tokens). ``loss`` lists the
    stretches of ``text`` to learn, in code points; ``repeated_turns`` counts the masked turns it
    begins with. ``token_count`` gives the number of tokens of a text column; it
    is asked about whole turns in the template, marks and role included. A window stays within
    ``window_tokens`` unless a single new turn with the system turn exceeds it; turns are never cut.

    Null roles and texts count as empty; rows with a null ``conv_id`` form one conversation. Turns of
    equal number are ordered by role and text, and repeated rows are repeated turns. Each task
    streams its conversations and holds one window at a time, however long a conversation is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ("repeated_turns", pa.int32()), ("n_tokens", pa.int64()),
            ]
        )
        window = None
        for batch in batches:
            done = []
            for conv_id, role, head, rest, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                if window is None or window.conv_id != conv_id:
                    if window:
                        done.append(window.row())
                    window = _Window(conv_id)
                turn = (role, head + rest, len(head), len(head) + len(rest) - len(END), tokens)
                if len(window.turns) > window.repeated and window.tokens + tokens > window_tokens:
                    done.append(window.row())
                    window.restart(history_tokens)
                    if window.tokens + tokens > window_tokens:
                        # A long turn leaves no room for repeated ones.
                        window.turns = [window.system] if window.system else []
                        window.repeated, window.tokens = len(window.turns), sum(t[4] for t in window.turns)
                if role == "system" and not window.turns:
                    window.system = turn
                window.turns.append(turn)
                window.tokens += tokens
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if window:
            yield pa.RecordBatch.from_pylist([window.row()], schema=schema)

    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role").alias("role"), text("text").alias("text"))
    head, rest = format_turn(F.col("role"), F.col("text"))
    counted = rows.withColumn("tokens", token_count(F.concat(head, rest)).cast("long"))
    ordered = counted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", head.alias("head"), rest.alias("rest"), "tokens").mapInArrow(run, _WINDOWS)


def read_back(windows: DataFrame) -> DataFrame:
    """What the formatted windows say, per conversation, for checking them against their source.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): the digest of role,
    line break, text and line break of every turn that is not repeated, and length and digest of the
    unescaped text under the loss mask. ``windows`` must be a result of :func:`format_conversations`
    or a stored copy of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        state = None

        def close(rows: list) -> None:
            if state:
                rows.append((state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]))

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

        for batch in batches:
            rows = []
            for conv_id, text, loss, repeated in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or state[0] != conv_id:
                    close(rows)
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse_turns(text)[repeated:]:
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    learnt = unescape(text[span["start"] : span["end"]])
                    state[3] += len(learnt)
                    state[4].update(learnt.encode())
                state[5] += len(text)
            yield batch_of(rows)
        rows = []
        close(rows)
        yield batch_of(rows)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.select("conv_id", "text", "loss", "repeated_turns").mapInArrow(run, _READ)
