"""The default chat template: ``<turn role>``, a newline, the content, ``</turn>`` and a newline."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from urllib.parse import quote, unquote

_TO_ESCAPE = re.compile(r"<(?=\\*/?turn)")
_ESCAPED = re.compile(r"<\\(?=\\*/?turn)")
_TURN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Insert a backslash into anything resembling a turn tag, even if already escaped. Other text is unchanged."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub("<", text)


def render(messages: Sequence[Mapping[str, str]]) -> str:
    """Render messages as text, escaping roles and content so that neither can inject turn tags."""
    return "".join(
        f"<turn {quote(message['role'])}>\n{escape(message['content'])}</turn>\n"
        for message in messages
    )


def parse(text: str) -> list[tuple[str, str]]:
    """Parse rendered ``text`` into (role, content) pairs."""
    return [(unquote(role), unescape(content)) for role, content in _TURN.findall(text)]
