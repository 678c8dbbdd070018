"""Typed content parts and a visitor that renders them with the chat template.

    <|turn|>user<|content|>What is this?<|image|><|end|><|turn|>assistant<|content|>A cat.<|end|>

Each attachment is rendered as a placeholder. Attachment references are recorded in the same order,
along with the number of model tokens each placeholder expands to. To prevent special-token
injection, a backslash is inserted into every control string and existing backslashes are doubled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>"

# A backslash is inserted after each match: an existing backslash, or the first character of a
# special token from this or another common chat template.
_ESCAPE_PATTERN = re.compile(r"\\|<(?=\||/?s>|unk>|</?SYS>>)|\[(?=/?INST\])")
_UNESCAPE_PATTERN = re.compile(r"([\\<\[])\\")
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (TURN, CONTENT, END))), re.DOTALL
)


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and text of each turn, leaving placeholders in the text."""
    for turn in _TURN_PATTERN.finditer(formatted):
        yield unescape(turn[1]), unescape(turn[2])


@dataclass(frozen=True)
class ChatFormat:
    """Settings for which roles contribute to the loss and how attachment tokens are counted."""

    loss_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 768
    # Fallback for attachments whose size is missing or not a positive number.
    default_tokens: int = 256


@dataclass(frozen=True)
class Text:
    text: str | None = None

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None = None
    width: int | None = None
    height: int | None = None

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None = None
    seconds: float | None = None

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None = None
    pages: int | None = None

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def typed_part(fields: dict | None) -> Part:
    """Convert a struct to a part. A missing type maps to ``Text``, an unknown one to ``Document``."""
    get_field = (fields or {}).get
    match get_field("type"):
        case "text" | None:
            return Text(get_field("text"))
        case "image":
            return Image(get_field("uri"), get_field("width"), get_field("height"))
        case "audio":
            return Audio(get_field("uri"), get_field("seconds"))
        case _:
            return Document(get_field("uri"), get_field("pages"))


class Flattener:
    """Visitor that renders successive turns as one string. Offsets are code points in ``text()``.

    Attributes:
        prose: escaped roles and texts, whose tokens still need to be counted by a tokenizer.
        fixed_tokens: number of special tokens, with placeholders counted at their expanded size.
        loss_spans: text spans of the ``loss_roles``, excluding special tokens and placeholders.
    """

    def __init__(self, chat_format: ChatFormat) -> None:
        self.format = chat_format
        self.turns = self.length = self.fixed_tokens = 0
        self.prose: list[str] = []
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []
        self._pieces: list[str] = []
        self._pending: list[str] = []
        self._learnt = False

    def text(self) -> str:
        return "".join(self._pieces)

    def visit_turn(self, role: str, parts: Iterable[Part]) -> None:
        self._learnt = role in self.format.loss_roles
        self._mark(TURN)
        self._write_prose(role)
        self._mark(CONTENT)
        for part in parts:
            part.accept(self)
        self._mark(END)
        self.turns += 1

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, as a special token could span two.
        self._pending.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        patch_size = self.format.patch_pixels
        patch_cols, patch_rows = (
            math.ceil(_sanitize_size(dim) / patch_size)
            for dim in (part.width, part.height)
        )
        self._attach("image", part.uri, patch_cols * patch_rows)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            _sanitize_size(part.seconds) * self.format.tokens_per_second,
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _sanitize_size(part.pages) * self.format.tokens_per_page,
        )

    def _attach(self, kind: str, uri: str | None, estimated_tokens: float) -> None:
        placeholder = f"<|{kind}|>"
        n_tokens = math.ceil(estimated_tokens) or self.format.default_tokens
        self._mark(placeholder, n_tokens)
        start = self.length - len(placeholder)
        self.attachments.append(
            {"kind": kind, "uri": uri, "start": start, "tokens": n_tokens}
        )

    def _mark(self, special_token: str, n_tokens: int = 1) -> None:
        if text := "".join(self._pending):
            start = self.length
            self._write_prose(text)
            if self._learnt:
                self.loss_spans.append({"start": start, "end": self.length})
        self._pending.clear()
        self.fixed_tokens += n_tokens
        self._write(special_token)

    def _write_prose(self, text: str) -> None:
        self.prose.append(escape(text))
        self._write(self.prose[-1])

    def _write(self, fragment: str) -> None:
        self._pieces.append(fragment)
        self.length += len(fragment)


def _sanitize_size(value: float | None) -> float:
    """Return ``value``, or 0 if it is missing, negative, NaN or at least 2^31."""
    return value if value is not None and 0 < value < 2**31 else 0
