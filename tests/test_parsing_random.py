"""Randomised play objects against Python's csv module.

Objects are generated with a fixed seed: reordered and missing header
columns, extra columns, quoted fields with commas, doubled quotes and line
breaks, CRLF or LF line ends, byte-order marks, blank lines, header-only
files and a missing final line end. All values are made up for the test.
"""

from __future__ import annotations

import csv
import io
import random

from riffle.sources import play_objects

COLUMNS = ("user_id", "track_id", "listen_time", "device")
ALPHABET = ['a', 'Z', '7', ' ', ',', '"', '\n', '\r\n', 'é', 'ü', '-', '.', ':', 'NA', '']


def _value(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 6)))


def _field(value: str, rng: random.Random) -> str:
    """CSV-quote a value when it needs it, and sometimes when it does not."""
    if any(ch in value for ch in ',"\r\n') or rng.random() < 0.15:
        return '"' + value.replace('"', '""') + '"'
    return value


def _object(rng: random.Random) -> str:
    header = rng.sample(["user_id", "track_id", "listen_time", "device", "Extra Col"], rng.randint(1, 5))
    eol = rng.choice(["\n", "\r\n"])
    lines = [",".join(header)]
    for _ in range(rng.randint(0, 6)):
        if rng.random() < 0.1:
            lines.append("")
            continue
        values = [_value(rng) for _ in header]
        if all(v == "" for v in values):
            values[0] = "x"
        lines.append(",".join(_field(v, rng) for v in values))
    text = eol.join(lines)
    if rng.random() < 0.7:
        text += eol
    if rng.random() < 0.2:
        text = "\ufeff" + text
    return text


def _expected(objects: dict[str, str]) -> list[tuple]:
    out = []
    for path, text in objects.items():
        records = [r for r in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")) if r]
        if not records:
            continue
        names = [h.lower().replace(" ", "_") for h in records[0]]
        for line_no, rec in enumerate(records[1:], start=1):
            row = dict(zip(names, rec))
            out.append((path, line_no, *[(row.get(c) or None) for c in COLUMNS]))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_random_objects_parse_like_python_csv(spark):
    rng = random.Random(20250301)
    objects = {f"streaming-data/obj-{i:04d}.csv": _object(rng) for i in range(300)}
    df = spark.createDataFrame(sorted(objects.items()), "path string, content string")
    got = sorted((tuple(r) for r in play_objects.parse_play_objects(df).collect()), key=lambda r: (r[0], r[1]))
    assert got == _expected(objects)
