"""Strict parsing of staged records, checked against a brute-force parser written here."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
import uuid

import pytest
from hypothesis import strategies as st

from wareshift.jobs.stage import stage_files
from wareshift.operators.schema import ColumnSpec, TableSpec
from wareshift.sources.stage import read_stage_records, table_objects

SPEC = TableSpec(
    "PAY",
    "AUTH",
    (
        ColumnSpec(1, "ID", "I8", "BIGINT", "bigint", 8, None),
        ColumnSpec(2, "CODE", "CF", "CHAR(4)", "char(4)", 4, None),
        ColumnSpec(3, "AMT", "D", "DECIMAL(6,2)", "decimal(6,2)", 8, None),
        ColumnSpec(4, "TS", "TS", "TIMESTAMP(6)", "timestamp_ntz", 26, None),
        ColumnSpec(5, "DAY", "DA", "INTDATE", "date", 4, None),
        ColumnSpec(6, "NOTE", "CV", "VARCHAR(5)", "varchar(5)", 5, None),
    ),
)

# Records made up for the test, good and bad.
RECORDS = [
    '"1","AB12","12.50","2024-01-02 03:04:05.123456","2024-02-29","hi"',
    "2,AB,1.5,2024-01-02 03:04:05,2023-12-31,",
    '"3","A,B","0","2024-01-02 03:04:05.1","2024-01-01",""\r',
    '"4","x""y","-9999.99","2024-01-02 03:04:05",\\N,"t\nw"',
    '"5","AB","1.234","2024-01-02 03:04:05","2024-01-01","ok"',
    '"6","AB","12345.00","2024-01-02 03:04:05","2024-01-01","ok"',
    '"7","AB","1.00","2024-01-02 03:04:05","2023-02-29","ok"',
    '"8","AB","1.00","2024-01-02 25:04:05","2024-01-01","ok"',
    '"9","AB","1.00","2024-01-02 03:04:05.1234567","2024-01-01","ok"',
    '"10","AB","1.00","2024-01-02 03:04:05","2024-01-01"',
    '"11","AB","1.00","2024-01-02 03:04:05","2024-01-01","ok","extra"',
    '"ID","CODE","AMT","TS","DAY","NOTE"',
    '"12","ABCDE","1.00","2024-01-02 03:04:05","2024-01-01","ok"',
    '"13","AB","1.00","2024-01-02 03:04:05","2024-01-01","toolong"',
    '"14","AB","n/a","2024-01-02 03:04:05","2024-01-01","ok"',
    '"15","AB","1.00","2024-01-02 03:04:05","2024-1-1","ok"',
    '"16"x,"AB","1.00","2024-01-02 03:04:05","2024-01-01","ok"',
    '" 17","AB","1.00","2024-01-02 03:04:05","2024-01-01","ok"',
    '99999999999999999999,"AB","1.00","2024-01-02 03:04:05","2024-01-01","ok"',
    '"18","日本ab","1.00","2024-01-02 03:04:05","2024-01-01","ünï"',
    "",
]


def brute_force_fields(rec: str):
    """Split a record by walking it character by character; None when its syntax is broken."""
    if rec.endswith("\r"):
        rec = rec[:-1]
    fields, i, n = [], 0, len(rec)
    while True:
        if i < n and rec[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if rec[j] == '"':
                    if j + 1 < n and rec[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(rec[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
        else:
            j = i
            while j < n and rec[j] not in ',"':
                j += 1
            if j < n and rec[j] == '"':
                return None
            raw = rec[i:j]
            fields.append(None if raw in ("", "\\N") else raw)
            i = j
        if i == n:
            return fields
        if rec[i] != ",":
            return None
        i += 1
        if i == n:
            fields.append(None)
            return fields


def brute_force_reason(rec: str):
    fields = brute_force_fields(rec)
    if fields is None or len(fields) != 6:
        return "malformed"
    ident, code, amt, ts, day, note = fields
    try:
        if ident is not None:
            assert ident.lstrip("+-").isdigit()
            assert -(2**63) <= int(ident) < 2**63
        if amt is not None:
            whole, _, frac = amt.lstrip("+-").partition(".")
            assert whole.isdigit() and (frac == "" or frac.isdigit()) and len(frac) <= 2 and len(whole) <= 4
            assert "." not in amt or frac
        if ts is not None:
            assert len(ts) in (19,) or (20 < len(ts) <= 26 and ts[19] == ".")
            dt.datetime.strptime(ts[:19], "%Y-%m-%d %H:%M:%S")
        if day is not None:
            assert len(day) == 10
            dt.datetime.strptime(day, "%Y-%m-%d")
    except (AssertionError, ValueError):
        return "malformed"
    if (code is not None and len(code) > 4) or (note is not None and len(note) > 5):
        return "too_long"
    return None


def _records_df(spark):
    rows = [("stage/AUTH_export-1.csv", i + 1, r) for i, r in enumerate(RECORDS)]
    rows.append(("stage/AUTH_export-1.csv", 1, RECORDS[0]))  # the same record listed twice
    return spark.createDataFrame(rows, "object_key string, record_no long, record string")


def test_files_are_cut_into_records(spark):
    # Staged files made up for the test: CRLF records, a quoted line feed, a blank line, a decoy name.
    folder = tempfile.mkdtemp(prefix="wareshift-files-")
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "AUTH_export-1.csv"), "w", newline="") as fh:
        fh.write('"1","a\nb"\r\n"2",""\r\n\n3,x')
    with open(os.path.join(folder, "sub", "AUTH_export-2.CSV"), "w", newline="") as fh:
        fh.write('"4","q""uote"\n')
    with open(os.path.join(folder, "DISAUTH_export-3.csv"), "w", newline="") as fh:
        fh.write('"5","no"\n')
    records = table_objects(read_stage_records(spark, folder), "AUTH")
    got = sorted((os.path.basename(r["object_key"]), r["record_no"], r["record"]) for r in records.collect())
    assert got == [
        ("AUTH_export-1.csv", 1, '"1","a\nb"\r'),
        ("AUTH_export-1.csv", 2, '"2",""\r'),
        ("AUTH_export-1.csv", 3, ""),
        ("AUTH_export-1.csv", 4, "3,x"),
        ("AUTH_export-2.CSV", 1, '"4","q""uote"'),
    ]


def test_stage_folder_keeps_objects_and_order(spark, monkeypatch):
    from wareshift.plans.stage import stage_folder

    shared = tempfile.mkdtemp(prefix="wareshift-shared-")
    os.makedirs(os.path.join(shared, "old"))
    # Export files made up for the test, with a decoy whose name contains the table's.
    files = {
        "AUTH_export-1.csv": '"1","a\nb"\r\n"2","c"\r\n',
        "old/AUTH_export-1.csv": '"1","x"\n',
        "DISAUTH_export-1.csv": '"9","no"\n',
        "AUTH_export-2.txt": '"8","no"\n',
    }
    for name, text in files.items():
        with open(os.path.join(shared, name), "w", newline="") as fh:
            fh.write(text)
    stage = os.path.join(tempfile.mkdtemp(prefix="wareshift-stage-"), "AUTH_export")
    staged = sorted(tuple(r) for r in stage_folder(spark, shared, stage, "AUTH").collect())
    assert staged == [
        ("AUTH_export-1.csv", 1, '"1","a\nb"\r'),
        ("AUTH_export-1.csv", 2, '"2","c"\r'),
        ("old/AUTH_export-1.csv", 1, '"1","x"'),
    ]
    # A rerun replaces the prefix instead of adding to it.
    os.remove(os.path.join(shared, "old", "AUTH_export-1.csv"))
    # Another table's file, however large, does no harm.
    monkeypatch.setattr(read_stage_records, "__kwdefaults__", {**read_stage_records.__kwdefaults__, "max_file_bytes": 40})
    with open(os.path.join(shared, "DISAUTH_export-2.csv"), "w") as fh:
        fh.write('"7","no"\n' * 20)
    again = sorted(tuple(r) for r in stage_folder(spark, shared, stage, "AUTH").collect())
    assert again == staged[:2]


def test_staging_again_replaces_the_prefix(spark, data_dir):
    work = tempfile.mkdtemp(prefix="wareshift-stage-")
    first = {r.stage_key for r in stage_files(spark, os.path.join(data_dir, "sf0.001"), work=work).collect()}
    second = stage_files(spark, os.path.join(data_dir, "sf0.001"), source_folder="exports/old/", work=work)
    assert first and {r.stage_key for r in second.collect()} < {k.replace("/old/", "/") for k in first}
    assert spark.read.parquet(f"{work}/CARD_AUTH_export").count() == second.count()


FIELD = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\n\r\\N1')), max_size=8))


def _render(fields, quote_mask):
    out = []
    for value, quoted in zip(fields, quote_mask):
        if value is None:
            out.append("\\N")
        elif quoted or value == "" or any(ch in value for ch in ',"\n\r') or value == "\\N":
            out.append('"' + value.replace('"', '""') + '"')
        else:
            out.append(value)
    return ",".join(out)


def _brute_force_card_auth(fields):
    """Reason for one CARD_AUTH record's fields (auth_id, card_token, auth_ts, amount, merchant_cat, status, channel, note, auth_date)."""
    if fields is None or len(fields) != 9:
        return "malformed", None
    ident, token, ts, amount, cat, status, channel, note, day = fields
    try:
        if ident is not None:
            assert ident.lstrip("+-").isdigit() and ident[:1] in "+-0123456789"
            value = int(ident)
            assert -(2**63) <= value < 2**63
        if ts is not None:
            assert len(ts) == 19 or (21 <= len(ts) <= 26 and ts[19] == "." and ts[20:].isdigit())
            dt.datetime.strptime(ts[:19], "%Y-%m-%d %H:%M:%S")
        if amount is not None:
            sign = amount[:1] in "+-"
            whole, _, frac = amount[sign:].partition(".")
            assert whole.isdigit() and len(whole.lstrip("0")) <= 10
            assert ("." not in amount) or (frac.isdigit() and len(frac) <= 2)
        if day is not None:
            assert len(day) == 10 and day[4] == "-" and day[7] == "-"
            dt.datetime.strptime(day, "%Y-%m-%d")
    except (AssertionError, ValueError):
        return "malformed", None
    limits = [None, 24, None, None, 4, 1, 16, 200, None]
    if any(lim is not None and f is not None and len(f) > lim for f, lim in zip(fields, limits)):
        return "too_long", None
    return None, fields


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_card_auth_stage_matches_brute_force(spark, data_dir, folder):
    from wareshift.jobs import stage as sj

    path = os.path.join(data_dir, folder, "staged_records.parquet")
    listing = spark.read.parquet(path).select("object_key", "record_no", "record").collect()
    seen, expected_rejects, expected_good = set(), {}, []
    for key, no, rec in listing:
        name = key.rsplit("/", 1)[-1]
        if not (name.startswith("CARD_AUTH_export") and name.lower().endswith(".csv")) or (key, no) in seen:
            continue
        seen.add((key, no))
        reason, fields = _brute_force_card_auth(brute_force_fields(rec))
        if reason:
            expected_rejects[(key, no)] = reason
        else:
            expected_good.append(fields)
    root = os.path.join(data_dir, folder)
    got_rejects = {(r["object_key"], r["record_no"]): r["reason"] for r in sj.load_rejects(spark, root).collect()}
    assert got_rejects == expected_rejects
    loaded = sj.load_stage_with_rejects(spark, root).collect()
    assert len(loaded) == len(expected_good)
    got_text = sorted((str(r["auth_id"]), r["card_token"], r["note"]) for r in loaded)
    want_text = sorted((str(int(f[0])) if f[0] is not None else "None", f[1], f[7]) for f in expected_good)
    assert got_text == want_text


def test_oversized_staged_file_is_refused(spark):
    from wareshift.sources.stage import StagedFileTooLarge

    folder = tempfile.mkdtemp(prefix="wareshift-big-")
    # A staged file made up for the test.
    with open(os.path.join(folder, "AUTH_export-1.csv"), "w") as fh:
        fh.write('"1","x"\n' * 100)
    with pytest.raises(StagedFileTooLarge):
        read_stage_records(spark, folder, max_file_bytes=100)
    assert read_stage_records(spark, folder).count() == 100
