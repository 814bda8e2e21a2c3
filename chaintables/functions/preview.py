"""Short previews of JSON payloads that keep their nested shape, for dead-letter records."""

from __future__ import annotations

import json
import math

import pyarrow as pa

TEXT_LIMIT = 512
KEYS, ITEMS = 10, 3
#: Levels shown of nested payloads; call trees can have a thousand.
LEVELS = 6


def _finite(number: str):
    """A JSON number with a fraction or exponent; as text where a double cannot hold it."""
    return float(number) if math.isfinite(float(number)) else number


def preview(value, levels: int = LEVELS):
    """``value`` with the first keys, items and characters of each object, list and text; deeper levels as '...'."""
    if isinstance(value, (dict, list)) and value and not levels:
        return "..."
    if isinstance(value, dict):
        return {k: preview(v, levels - 1) for k, v in list(value.items())[:KEYS]}
    if isinstance(value, list):
        return [preview(v, levels - 1) for v in value[:ITEMS]]
    text = str(value)
    return value if len(text) <= TEXT_LIMIT else f"{text[:TEXT_LIMIT]}..."


def summary(text: str | None) -> str:
    """Compact JSON ``{"type", "size", "preview"}`` of a JSON text.

    ``type`` is dict, list, str, int, float or bool, or 'text' for what isn't JSON; ``size``
    counts keys, elements or characters, and numbers have none. No payload and a JSON null give '{}'. A
    payload that is such a summary already is kept.
    """
    try:
        value = None if text is None else json.loads(text, parse_float=_finite)
        kind = type(value).__name__
    except (ValueError, RecursionError):
        value, kind = text, "text"
    if value is None:
        return "{}"
    if isinstance(value, dict) and "type" in value and value.keys() <= {"type", "size", "preview"}:
        found = value
    else:
        found = {"type": kind} | ({"size": len(value)} if hasattr(value, "__len__") else {}) | {"preview": preview(value)}
    # Half of a surrogate pair, which JSON can escape, is no valid text.
    return json.dumps(found, separators=(",", ":"), ensure_ascii=False).encode("utf-8", "replace").decode()


def summaries(texts: pa.Array) -> pa.Array:
    return pa.array([summary(t) for t in texts.to_pylist()], pa.string())
