"""Locate each turn in a chat template's output, treating the template as a black box.

A template is any function from a list of turns to a string. Each prefix of a conversation is
rendered and compared with the previous one; the appended output is that turn's span. The turn's
text is separated from its surrounding markers by rendering it with two probe texts. A template
rewrites history if its output does not start with the output for the previous prefix.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Collection, Sequence
from os.path import commonprefix
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


class Span(NamedTuple):
    """A turn's code point offsets in the output, both with and without its markers."""

    role: str
    loss: bool
    start: int | None
    end: int | None
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    """A formatted conversation. ``rewritten_at`` is the first turn that changed earlier output."""

    formatted: str
    spans: list[Span]
    rewritten_at: int | None


def render(
    template: Template,
    turns: Sequence[Turn],
    loss_roles: Collection[str],
    turn_indices: range | None = None,
) -> Rendering:
    """Format a conversation and compute the spans of ``turn_indices`` (all turns by default).

    If the template rewrites history, ``start`` and ``end`` are ``None`` and each turn's text is
    located in the final output. Text that the template omits gets an empty span.
    """
    turn_indices = range(len(turns)) if turn_indices is None else turn_indices
    final, output = (
        template(part) if part else "" for part in (turns, turns[: turn_indices.start])
    )
    spans, rewrites = [], []
    for index in turn_indices:
        prefix = turns[: index + 1]
        role = turns[index].role
        previous = output
        output = final if len(prefix) == len(turns) else template(prefix)
        if not output.startswith(previous):
            rewrites.append(index)
        if output.startswith(previous) and final.startswith(output):
            text_span = _locate_text(template, prefix, index, output, len(previous))
        else:
            text_span = _locate_text(template, turns, index, final, 0)
        spans.append(
            Span(role, role in loss_roles, len(previous), len(output), *text_span)
        )
    return merge_renderings([Rendering(final, spans, min(rewrites, default=None))])


def merge_renderings(parts: Sequence[Rendering]) -> Rendering:
    """Merge :func:`render` results for consecutive turn ranges, taking the text from the first."""
    spans = [span for part in parts for span in part.spans]
    rewrites = [part.rewritten_at for part in parts if part.rewritten_at is not None]
    if rewrites:
        spans = [span._replace(start=None, end=None) for span in spans]
    return Rendering(parts[0].formatted, spans, min(rewrites, default=None))


def _locate_text(
    template: Template, turns: Sequence[Turn], index: int, output: str, offset: int
) -> tuple[int, int]:
    """Return the span of a turn's text by diffing two probe renderings from ``offset`` onward."""
    before = turns[:index]
    turn = turns[index]
    after = turns[index + 1 :]
    probes = [
        template([*before, Turn(turn.role, text), *after])[offset:] for text in "ab"
    ]
    if probes[0] == probes[1]:
        return len(output), len(output)
    start = min(offset + len(commonprefix(probes)), len(output))
    suffix_length = len(commonprefix([probe[::-1] for probe in probes]))
    return start, max(start, len(output) - suffix_length)


_TAGGED_TURN = re.compile(r'<turn role="([^"]*)">(.*?)</turn>\n', re.DOTALL)
_NEEDS_ESCAPE = re.compile(r"<(?=/?turn)|&(?=lt;|amp;)")
_ESCAPED = re.compile(r"&(?:lt|amp);")


def tagged(turns: Sequence[Turn]) -> str:
    """The default template: ``<turn role="user">text</turn>`` and a line break for each turn."""
    return "".join(
        f'<turn role="{html.escape(role)}">{escape(text)}</turn>\n'
        for role, text in turns
    )


def parse_tagged(formatted: str) -> list[Turn]:
    """Parse the output of :func:`tagged` back into the exact original turns."""
    matches = _TAGGED_TURN.findall(formatted)
    return [Turn(html.unescape(role), unescape(text)) for role, text in matches]


def escape(text: str) -> str:
    """Escape text so it cannot open or close a turn. Other uses of ``<`` and ``&`` are kept."""
    if "<" not in text and "&" not in text:
        return text
    return _NEEDS_ESCAPE.sub(lambda match: html.escape(match[0]), text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPED.sub(lambda match: html.unescape(match[0]), text)
