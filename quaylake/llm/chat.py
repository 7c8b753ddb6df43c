"""Conversations of typed content parts as training text.

A visitor flattens the parts of a message in order. Text is kept; an image,
audio or document part becomes a numbered placeholder, with a record of what it
refers to and how many tokens it will take once a model has expanded it.
Markers open and close every turn. What looks like a marker inside a text is
escaped, so the formatted text can be read back exactly."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Starts of the control strings of this and other common templates; each loses
# its first character to an escape when it occurs in a text.
_CONTROL = re.compile(r"\\|<(?=\||/?s>)|\[(?=/?INST\])")
_ESCAPES = {"\\": "\\\\", "<": "\\l", "[": "\\b"}
_ESCAPED = re.compile(r"\\([\\lb])")
_PLAIN = {v[1]: k for k, v in _ESCAPES.items()}
_FORMATTED = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)

# A part: its kind, its text or the place of its file, and its size: pixels of
# an image (width, height), seconds of audio, or pages of a document.
PART = "struct<kind:string,value:string,width:double,height:double>"
ATTACHMENT = "struct<number:int,kind:string,reference:string,tokens:int>"


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _PLAIN[m[1]], text)


@dataclass
class PartVisitor:
    """Flattens parts, one method for each kind; `number` goes on through a conversation."""
    number: int = 0
    pixels_per_token: int = 28 * 28
    tokens_per_second: float = 12.5
    tokens_per_page: int = 1_000
    out: list[str] = field(default_factory=list)
    run: list[str] = field(default_factory=list)  # text parts that follow each other
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_other)(part)

    def visit_text(self, part) -> None:
        self.run.append(part["value"] or "")

    def visit_image(self, part) -> None:
        self._attach(part, (part["width"] or 0) * (part["height"] or 0) / self.pixels_per_token)

    def visit_audio(self, part) -> None:
        self._attach(part, (part["width"] or 0) * self.tokens_per_second)

    def visit_document(self, part) -> None:
        self._attach(part, (part["width"] or 0) * self.tokens_per_page)

    def visit_other(self, part) -> None:
        raise ValueError(f"unknown kind of content part: {part['kind']}")

    def _attach(self, part, tokens: float) -> None:
        self._end_run()
        self.number += 1
        self.out.append(f"<|{part['kind']} {self.number}|>")
        self.attachments.append({"number": self.number, "kind": part["kind"], "reference": part["value"],
                                 "tokens": max(1, ceil(tokens))})

    def _end_run(self) -> None:
        # Escaped as one text: two parts may only together form a control string.
        self.out.append(escape("".join(self.run)))
        self.run = []

    def flat(self, parts: Iterable) -> tuple[str, list[dict]]:
        """The parts as one text, and the attachments among them."""
        self.out, self.run, self.attachments = [], [], []
        for part in parts:
            self.visit(part)
        self._end_run()
        return "".join(self.out), self.attachments


def formatted_turns(messages: DataFrame) -> DataFrame:
    """One row per row of `messages` (conv_id, turn, role, parts), in order:
    conv_id, nth, formatted, loss_start, loss_end, attachments.

    The `formatted` texts of a conversation, joined in order of `nth`, are its
    training text. Characters loss_start to loss_end of that text are what an
    assistant wrote and a model learns; both are NULL for other roles. Turns go
    in ascending order, NULL last, then by role and text; repeated rows are
    all kept. A NULL role is empty, as is a part whose text is NULL. Rows of a
    conversation stream through one task, a batch at a time; it is never held
    as a whole."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv = nth = at = visitor = None
        for pdf in batches:
            rows = []
            for cid, role, parts in zip(pdf["conv_id"], pdf["role"], pdf["parts"]):
                if visitor is None or cid != conv:
                    conv, nth, at, visitor = cid, 0, 0, PartVisitor()
                body, attachments = visitor.flat(parts if parts is not None else [])
                head = f"{TURN}{escape(role or '')}{TEXT}"
                learn = role == "assistant"
                rows.append((cid, nth, head + body + END, at + len(head) if learn else None,
                             at + len(head) + len(body) if learn else None, attachments))
                nth, at = nth + 1, at + len(head) + len(body) + len(END)
            out = pd.DataFrame(rows, columns=["conv_id", "nth", "formatted", "loss_start", "loss_end", "attachments"])
            yield out.astype({"loss_start": "Int64", "loss_end": "Int64"})

    ordered = (messages.select("conv_id", "turn", "role", "parts").repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "parts"))
    return ordered.mapInPandas(run, "conv_id long, nth long, formatted string, loss_start long, loss_end long, "
                                    f"attachments array<{ATTACHMENT}>")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn; placeholders stay in the text."""
    role, text = _FORMATTED.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


def digests(turns: DataFrame) -> DataFrame:
    """One row per conversation, read back from the result of `formatted_turns`
    while it streams by: n_turns, a digest of all roles and texts, and number
    and digest of the characters that a model learns. A table without rows
    gives none."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None

        def row():
            return (conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])

        for pdf in batches:
            rows = []
            for cid, formatted, start, end in zip(pdf["conv_id"], pdf["formatted"], pdf["loss_start"], pdf["loss_end"]):
                if state is None or cid != conv:
                    if state is not None:
                        rows.append(row())
                    conv, state = cid, [0, sha256(), 0, sha256(), 0]
                role, text = read_turn(formatted)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if not pd.isna(start):
                    learned = unescape(formatted[int(start) - state[4]:int(end) - state[4]])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(formatted)
            yield pd.DataFrame(rows, columns=names)
        if state is not None:
            yield pd.DataFrame([row()], columns=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return turns.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations of plain text (conv_id, turn, role, text) formatted and read back."""
    part = F.struct(F.lit("text").alias("kind"), F.coalesce("text", F.lit("")).alias("value"),
                    F.lit(None).cast("double").alias("width"), F.lit(None).cast("double").alias("height"))
    return digests(formatted_turns(conversations.withColumn("parts", F.array(part))))
