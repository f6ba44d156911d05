"""A plain-Python reading of landing files, used to check the Spark parser.

It follows the documented rules directly with the standard json and csv
modules, file by file, so it only suits the small test tables.
"""

from __future__ import annotations

import csv
import json

REQUIRED = {
    "claims": ["id", "npi", "ndc", "price", "quantity", "timestamp"],
    "reverts": ["id", "claim_id", "timestamp"],
    "pharmacies": ["chain", "npi"],
}


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def parse_file(path: str, content: str):
    """(status, [(position, record)]) of one file."""
    if path.endswith(".json"):
        if content == "":
            return "empty", []
        try:
            data = json.loads(content, parse_float=lambda s: _Literal(s), parse_int=lambda s: _Literal(s))
        except json.JSONDecodeError:
            return "unreadable", []
        if not isinstance(data, list):
            return "unreadable", []
        recs = [(i, {k: (str(v) if isinstance(v, _Literal) else _text(v)) for k, v in e.items()})
                for i, e in enumerate(data) if isinstance(e, dict)]
        return ("loaded" if recs else "empty"), recs
    if path.endswith(".csv"):
        if content == "":
            return "empty", []
        header, *data = [values for values in csv.reader(content.splitlines(keepends=True)) if values]
        recs = []
        for i, values in enumerate(data):
            rec = {}
            for j, name in enumerate(header):
                rec[name] = values[j] if j < len(values) else None
            recs.append((i + 1, rec))
        return ("loaded" if recs else "empty"), recs
    return "unsupported", []


class _Literal(str):
    """A JSON number kept as its literal text."""


def missing(folder: str, rec: dict) -> list[str]:
    return [f for f in REQUIRED.get(folder, []) if rec.get(f) in (None, "")]


def all_records(files):
    """[(folder, path, position, record)] over (path, content) pairs."""
    out = []
    for path, content in files:
        status, recs = parse_file(path, content)
        for pos, rec in recs:
            out.append((path.split("/", 1)[0], path, pos, rec))
    return out
