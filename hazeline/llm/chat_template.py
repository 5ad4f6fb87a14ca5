"""The chat template. Each turn is formatted as `<s>`, the role, a newline, the text, and `</s>`."""

from __future__ import annotations

import re

from hazeline.llm.pieces import SPACE_MARK

TURN_START = "<s>"
TURN_END = "</s>"

# Strings that must be escaped in text: this template's markers, those of other common templates, the
# symbol that the tokenizer would decode as a space, and the escape sequence prefix.
CONTROL_STRINGS = (
    TURN_START,
    TURN_END,
    "<unk>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    SPACE_MARK,
    "&#",
)

_CONTROL_PATTERN = re.compile(
    "|".join(
        f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in CONTROL_STRINGS
    )
)
_ESCAPE_PATTERN = re.compile(r"&#([0-9]+);")


def escape(text: str) -> str:
    """Replace the first character of each control string with a numeric character reference, as in `&#60;/s>`."""
    return _CONTROL_PATTERN.sub(lambda match: f"&#{ord(match[0])};", text)


def unescape(text: str) -> str:
    """Decode numeric character references. Exact inverse of `escape`."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)


def format_turn_header(role: str) -> str:
    """Return the escaped role line that follows a turn's start marker."""
    return escape(role).replace("\n", "&#10;") + "\n"


def parse_turn(content: str) -> tuple[str, str]:
    """Parse the content between a turn's start and end markers into its unescaped role and text."""
    role, _, text = content.partition("\n")
    return unescape(role), unescape(text)
