"""Chat template that renders each turn as `<|im_start|>role\\ntext<|im_end|>\\n`, with reversible escaping."""

import re
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_OPENER = re.compile(r"<(\\*\|)")
_ESCAPED_OPENER = re.compile(r"<\\(\\*\|)")


def escape(text: str) -> str:
    """Insert a backslash into every `<|` to prevent control token injection. Escaped occurrences get another."""
    return _OPENER.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED_OPENER.sub(r"<\1", text)


def render(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's header, body and footer. Special characters in the role are percent-encoded."""
    return f"{TURN_START}{quote(role)}\n", escape(text), f"{TURN_END}\n"


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into (role, text) turns."""
    turns = (
        turn.removesuffix(f"{TURN_END}\n").partition("\n")
        for turn in formatted.split(TURN_START)[1:]
    )
    return [(unquote(role), unescape(body)) for role, _, body in turns]
