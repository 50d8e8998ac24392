"""Ticket CSV files: record borders, broken quotes and types.  All files are made up for the tests."""

import random
import re

import pytest

from cellwatch.plans import feeds
from cellwatch.sources import exports as X

HEADER = ("PROM_NUMBER,REPORTED,EQUP_EQUT_ABBREVIATION,EQUP_INDEX,DEGRADED_KPI,ROOT_CAUSE,ALARM_COUNT,STATUS,SEVERITY,"
          "CLEARED,DESCRIPTION")


def record(number, text="ok", time="3/7/2024 9:05"):
    return f"{number},{time},BTS,BSC01|KH0042A,TCH,NA,2,Open,Minor,,{text}"


def test_records_behind_a_broken_one_are_kept(spark, tmp_path):
    lines = [HEADER, record(1), record(2, '"never closed, with a comma'), record(3, '"two\nlines, ""quoted"""'), record(4, '"closed"badly'),
             "", record(5), record(6, time="13/45/2024"), record(7)]
    (tmp_path / "a.csv").write_text("\n".join(lines), encoding="utf-8")
    (tmp_path / "b.csv").write_text(HEADER + "\n" + record(8) + "\n", encoding="utf-8")
    found = {(r.file_name, r.line_no): r.line for r in X.csv_file_records(spark, str(tmp_path)).collect()}
    assert found[("a.csv", 4)] == lines[3] and found[("a.csv", 6)] == lines[4] and len(found) == 11
    rows = {(r.file_name, r.start_line): r for r in feeds.ingest_ticket_csv_files(spark, str(tmp_path)).collect()}
    assert {k: r.ticket_id for k, r in rows.items()} == {
        ("a.csv", 2): "1", ("a.csv", 4): "3", ("a.csv", 8): "5", ("a.csv", 10): "7", ("b.csv", 2): "8"}
    assert rows[("a.csv", 4)].description == 'two\nlines, "quoted"' and rows[("a.csv", 2)].root_cause is None


def test_time_pattern(spark, tmp_path):
    (tmp_path / "c.csv").write_text(HEADER + "\n" + record(1, time="2024-03-07 09:05"), encoding="utf-8")
    (row,) = feeds.ingest_ticket_csv_files(spark, str(tmp_path), "yyyy-MM-dd HH:mm").collect()
    assert (row.reported.day, row.reported.hour) == (7, 9)


def read_by_hand(text):
    """(line number, record), character by character from one record to the next."""
    out, at, text = [], 0, text if text.endswith("\n") else text + "\n"
    while at < len(text):
        i = at
        while True:
            if text[i] == '"':
                closed = re.compile(r'(?:[^"]|"")*"(?!")').match(text, i + 1)
                if not closed or text[closed.end()] not in ",\n":
                    i = text.index("\n", i)
                    break
                i = closed.end()
            else:
                i = min(text.index("\n", i), text.find(",", i) if "," in text[i:] else len(text))
            if text[i] == "\n":
                break
            i += 1
        out.append((text.count("\n", 0, at) + 1, text[at:i]))
        at = i + 1
    return out


@pytest.mark.parametrize("part_size", [24, 1 << 20])
def test_files_are_read_in_parts(spark, tmp_path, monkeypatch, part_size):
    # Made-up files of quotes, commas and line ends, so that parts begin in every state.
    rng = random.Random(3)
    texts = {f"{i}.csv": "".join(rng.choices(['"', ",", "\n", "a", '""', '"b\nc",'], [3, 3, 3, 3, 1, 2], k=rng.choice([5, 60, 120])))
             for i in range(12)}
    texts |= {"open.csv": 'a,"b\n' + "c\n" * 50, "long.csv": 'a,"b\n' + 'c""\n' * 30 + '",d\ne', "late.csv": 'a,"b\n' + "c\n" * 50 + '"d\n"e\nf"'}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    read = X._stored_lines

    def in_parts(*args):
        usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", part_size)
        try:
            return read(*args)
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", usual)

    monkeypatch.setattr(X, "_stored_lines", in_parts)
    got = sorted(tuple(r) for r in X.csv_file_records(spark, str(tmp_path)).collect())
    assert got == sorted((name, *r) for name, text in texts.items() for r in read_by_hand(text))
