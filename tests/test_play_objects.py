"""Play objects: per-file headers, quoting, BOM, CRLF, selection, folders.

Expected rows come from Python's csv module applied to each object on its
own, a brute-force reading independent of the regular expressions used on
Spark. The file contents are made up for these tests.
"""

from __future__ import annotations

import csv
import io
import os

import pytest
from riffle.sources import play_objects

# Made-up play files covering the layouts the ingest must accept.
OBJECTS = {
    "streaming-data/2025/03/01/a.csv": "user_id,track_id,listen_time\n1,10,2025-03-01 10:00:00\n2,11,2025-03-01 11:00:00\n",
    "streaming-data/2025/03/01/b.csv": "track_id,user_id,listen_time\r\n12,3,2025-03-01 12:00:00\r\n13,4,2025-02-27 12:00:00",
    "streaming-data/2025/03/02/sub/c.csv": "\ufeffuser_id,track_id,listen_time,device\n5,14,2025-03-02 01:00:00,\"tv, box\"\n6,15,2025-03-02 02:00:00,\"say \"\"hi\"\"\nthere\"\n7,16,,phone\n\n8, 17 ,NA,\n",
    "streaming-data/2025/03/03/d.csv": "user_id,listen_time\n9,2025-03-03 03:00:00\n",
    "streaming-data/2025/03/04/empty.csv": "user_id,track_id,listen_time\n",
    "streaming-data/2025/03/04/e-copy.csv": "user_id,track_id,listen_time\n1,10,2025-03-01 10:00:00\n",
    "streaming-data/2025/03/05/upper.CSV": "user_id,track_id,listen_time\n99,99,2025-03-05 00:00:00\n",
    "streaming-data/2025/03/05/notes.txt": "not a play file\n",
    "streaming-data/_SUCCESS": "",
}
COLUMNS = ("user_id", "track_id", "listen_time", "device")


def brute_force_log() -> list[tuple]:
    out = []
    for path, text in OBJECTS.items():
        if not path.endswith(".csv"):
            continue
        text = text.removeprefix("\ufeff")
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        if not records:
            continue
        header = [h.lower().replace(" ", "_") for h in records[0]]
        for line_no, rec in enumerate(records[1:], start=1):
            row = dict(zip(header, rec))
            out.append((path, line_no, *[(row.get(c) or None) for c in COLUMNS]))
    return sorted(out, key=lambda r: (r[0], r[1]))


def objects_df(spark):
    return spark.createDataFrame(sorted(OBJECTS.items()), "path string, content string")


def write_folder(root: str) -> None:
    for path, text in OBJECTS.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(text.encode("utf-8"))


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0], r[1]))


def test_folder_read_selects_csv_by_case_sensitive_suffix(spark, scratch):
    write_folder(scratch)
    log = play_objects.read_play_objects(spark, scratch)
    assert _sorted(log.collect()) == brute_force_log()


def test_folder_without_csv_objects_is_an_error(spark, scratch):
    os.makedirs(os.path.join(scratch, "x"))
    with open(os.path.join(scratch, "x", "a.CSV"), "w") as fh:
        fh.write("user_id\n1\n")
    with pytest.raises(FileNotFoundError):
        play_objects.read_play_objects(spark, scratch)


def test_quote_inside_a_field_is_text(spark):
    content = 'user_id,track_id,listen_time,device\n1,2,2025-03-01 10:00:00,6" phone\n3,4,2025-03-01 11:00:00,"a, ""b""\nc"\n'
    objects = spark.createDataFrame([("a.csv", content)], "path string, content string")
    rows = play_objects.parse_play_objects(objects).orderBy("line_no").collect()
    assert [(r.line_no, r.user_id, r.device) for r in rows] == [(1, "1", '6" phone'), (2, "3", 'a, "b"\nc')]
