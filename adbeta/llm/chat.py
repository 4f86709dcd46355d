"""Chat transcripts as training windows with a budget of tokens.

A conversation's turns are laid end to end; prefix sums of their tokens cut it
into windows of whole turns. Each window begins with the conversation's system
turn and with as many of the last turns before it as have ``history`` tokens of text.
What a window repeats is masked, so that every assistant text is a target
exactly once. Marks and escapes count too. No window exceeds the budget but those
of a single turn that does so alone: what is repeated gives way to new turns, the
history first and then the system turn.

Turns are ordered by ``turn`` (null first), then role and text, so repeated
turns keep all their copies. Null texts and roles count as empty. Control
strings inside texts get a backslash after their first sign; reading takes it
away again. A conversation is a sequence, so one task streams through it; what
that task holds is one window, whatever the conversation's length.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adbeta.llm.tables import map_rows, tokenizer_file
from adbeta.llm.tokencount import counter

BEGIN, END = "<|im_start|>", "<|im_end|>"

#: Strings that this template or common tokenizers read as control signs.
CONTROLS = (BEGIN, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_PLAIN = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROLS))
_ESCAPED = re.compile("|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in CONTROLS))


def escape(text: str) -> str:
    """No control string is left in the result, and :func:`unescape` gives the text back."""
    return _PLAIN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


@dataclass
class Turn:
    role: str
    text: str
    tokens: int = 0  # of what is written
    marks: int = 0  # of these, what is written around the text

    def written(self) -> tuple[str, str]:
        """What stands before the text, and the text with its end mark."""
        role = self.role.replace("\\", "\\\\").replace("\n", "\\n")
        return f"{BEGIN}{escape(role)}\n", f"{escape(self.text)}{END}\n"


@dataclass
class _Conversation:
    """Cuts one conversation into windows while its turns come in."""

    budget: int
    history: int
    system: Turn | None = None
    repeated: list[Turn] = field(default_factory=list)
    new: list[Turn] = field(default_factory=list)
    past: deque[Turn] = field(default_factory=deque)
    begun: int = 0
    tokens: int = 0

    def add(self, turn: Turn) -> Iterator[tuple]:
        if self.new and self.tokens + turn.tokens > self.budget:
            yield self.window()
        if not self.new:
            self._repeat(self.budget - turn.tokens)
            if turn.role == "system" and not self.begun:
                self.system = turn
        self.new.append(turn)
        self.tokens += turn.tokens

    def _repeat(self, room: int) -> None:
        """Chooses what fits before the first new turn: the system turn, then the latest turns of the history."""
        self.repeated, latest = [], []
        if self.begun and self.system and self.system.tokens <= room:
            self.repeated, room = [self.system], room - self.system.tokens
        for turn in reversed(self.past):
            if turn.tokens > room:
                break
            latest, room = [turn, *latest], room - turn.tokens
        self.repeated += latest
        self.tokens = sum(t.tokens for t in self.repeated)

    def window(self) -> tuple:
        """``window``, ``text``, ``n_repeated`` turns at its start, ``n_turns`` and the ``loss`` spans."""
        repeated, loss = self.repeated, []
        parts, at = [], 0
        for i, turn in enumerate([*repeated, *self.new]):
            head, body = turn.written()
            if turn.role == "assistant" and i >= len(repeated):
                loss.append({"start": at + len(head), "end": at + len(head) + len(body) - len(END) - 1})
            parts += [head, body]
            at += len(head) + len(body)
        text = "".join(parts)
        done = self.begun, text, len(repeated), len(repeated) + len(self.new), loss
        self.past.extend(t for t in self.new if t is not self.system)
        while self.past and sum(t.tokens - t.marks for t in self.past) > self.history:
            self.past.popleft()
        self.begun, self.new, self.tokens = self.begun + 1, [], 0
        return done


WINDOWS = "conv_id long, window long, text string, n_repeated int, n_turns int, loss array<struct<start:int,end:int>>"


def format_windows(conversations: DataFrame, budget: int = 2048, history: int = 512, path: str | None = None) -> DataFrame:
    """Windows of at most ``budget`` tokens from ``conv_id``, ``turn``, ``role`` and ``text``; see :data:`WINDOWS`.

    ``path`` is the tokenizer file that counts the tokens (by default byte_bpe_50k.json in TOKENIZER_DIR).
    """

    def rows(batches):
        count = counter(path or tokenizer_file("byte_bpe_50k.json"))
        current, open_one = object(), None
        for batch in batches:
            turns = [Turn(role, text) for _, role, text in batch]
            written, marks = (count.texts(["".join(t.written()) for t in some]) for some in (turns, [Turn(t.role, "") for t in turns]))
            for (conv_id, _, _), turn, turn.tokens, turn.marks in zip(batch, turns, written, marks, strict=True):
                if conv_id != current:
                    if open_one:
                        yield current, *open_one.window()
                    current, open_one = conv_id, _Conversation(budget, history)
                for window in open_one.add(turn):
                    yield conv_id, *window
        if open_one:
            yield current, *open_one.window()

    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    turns = conversations.select("conv_id", "turn", blank("role"), blank("text")).repartition("conv_id")
    ordered = turns.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return map_rows(ordered, WINDOWS, rows)


_WRITTEN = re.compile(f"{re.escape(BEGIN)}(.*)\n((?s:.*?)){re.escape(END)}\n")


def read_turns(text: str, n_repeated: int = 0) -> list[tuple[str, str]]:
    """Role and text of a window's turns, without those it repeats."""
    plain = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return [(plain(role), unescape(body)) for role, body in _WRITTEN.findall(text)[n_repeated:]]


def digest_windows(windows: DataFrame) -> DataFrame:
    """Reads windows back: per conversation the number and SHA-256 of its turns and of the text that bears loss."""
    import hashlib

    def rows(batches):
        current, told = object(), None
        for batch in batches:
            for conv_id, text, n_repeated, loss in batch:
                if conv_id != current:
                    if told:
                        yield current, told[0], told[1].hexdigest(), told[2], told[3].hexdigest(), told[4]
                    current, told = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, body in read_turns(text, n_repeated):
                    told[0] += 1
                    told[1].update(f"{role}\n{body}\n".encode("utf-8", "replace"))
                for span in loss:
                    target = unescape(text[span["start"] : span["end"]])
                    told[2] += len(target)
                    told[3].update(target.encode("utf-8", "replace"))
                told[4] += len(text)
        if told:
            yield current, told[0], told[1].hexdigest(), told[2], told[3].hexdigest(), told[4]

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_rows(ordered.select("conv_id", "text", "n_repeated", "loss"), schema, rows)
