"""Plain-Python models of the ingest, CSV and time rules, row by row.

They restate the rules the straightforward way -- one record, one line, one
batch at a time, in order -- so that the distributed plans can be compared
with them on whole tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

TABLE_COLUMNS = {
    "departments": [("id", "int"), ("department", "string")],
    "jobs": [("id", "int"), ("job", "string")],
    "hired_employees": [("id", "int"), ("name", "string"), ("datetime", "string"),
                        ("department_id", "int"), ("job_id", "int")],
}
TEXT_COLUMN = {"departments": "department", "jobs": "job", "hired_employees": "name"}
NULL_TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}
INT32 = (-(2 ** 31), 2 ** 31 - 1)


# --- time ------------------------------------------------------------------

_ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(?:Z|[+-]\d{2}:\d{2})?)?",
                  re.ASCII)


def parse_iso(text):
    if text is None:
        return None
    m = _ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def format_backup_time(value):
    text = value.strftime("%Y-%m-%d %H:%M:%S")
    return text + (f".{value.microsecond:06d}" if value.microsecond else "")


# --- CSV -------------------------------------------------------------------

def split_line(line: str) -> list[str]:
    """Split on commas outside double quotes; quotes removed, doubled quotes undone."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                quoted = False
            else:
                cur.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def null_token(field):
    return None if field is None or field in NULL_TOKENS else field


def parse_int(field):
    """(value, ok): blanks and an integral decimal allowed; ok is False for a bad present field."""
    if field is None:
        return None, True
    t = field.strip(" \t")
    if not re.fullmatch(r"[+-]?\d+(\.\d*)?", t, re.ASCII):
        return None, False
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None, False
    if d != d.to_integral_value():
        return None, False
    v = int(d)
    if not INT32[0] <= v <= INT32[1]:
        return None, False
    return v, True


def too_long(text, limit=100):
    return text is not None and len(text.rstrip(" ")) > limit


def scan_hire_line(line: str):
    f = [null_token(x) for x in split_line(line)]
    f += [None] * (5 - len(f))
    ident, ok1 = parse_int(f[0])
    dept, ok2 = parse_int(f[3])
    job, ok3 = parse_int(f[4])
    return {"id": ident, "name": f[1], "datetime_text": f[2], "datetime": parse_iso(f[2]),
            "department_id": dept, "job_id": job, "int_ok": ok1 and ok2 and ok3,
            "too_many_fields": len(split_line(line)) > 5, "dept_ok": ok2, "job_ok": ok3}


def quarantine_hires(lines):
    """(accepted rows by line_no, {line_no: reason}) for (line_no, line) pairs."""
    accepted, quarantined, seen = {}, {}, set()
    for line_no, line in sorted(lines):
        if line.strip(" ") == "":
            continue
        r = scan_hire_line(line)
        if r["too_many_fields"]:
            reason = "too_many_fields"
        elif r["id"] is None:
            reason = "bad_id"
        elif not (r["dept_ok"] and r["job_ok"]):
            reason = "bad_integer"
        elif too_long(r["name"]):
            reason = "too_long"
        elif r["datetime_text"] is not None and r["datetime"] is None:
            reason = "bad_datetime"
        elif r["id"] in seen:
            reason = "repeated_id"
        else:
            reason = None
            seen.add(r["id"])
        if reason:
            quarantined[line_no] = reason
        else:
            accepted[line_no] = r
    return accepted, quarantined


def quarantine_dimension_lines(lines):
    """{(file_name, line_no): (id, name, reason)} for (file_name, line_no, line) of the dimension files."""
    out, seen = {}, set()
    for file_name, line_no, line in sorted(lines):
        if line.strip(" ") == "":
            continue
        raw = split_line(line)
        f = [null_token(x) for x in raw] + [None]
        ident, _ = parse_int(f[0])
        name = f[1]
        if len(raw) > 2:
            reason = "too_many_fields"
        elif ident is None:
            reason = "bad_id"
        elif name is None:
            reason = "missing_name"
        elif too_long(name):
            reason = "too_long"
        elif (file_name, ident) in seen:
            reason = "repeated_id"
        else:
            reason = None
            seen.add((file_name, ident))
        out[(file_name, line_no)] = (ident, name, reason)
    return out


# --- JSON batches ------------------------------------------------------------

class _Repeated(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Repeated
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


def parse_payload(text):
    if text is None:
        return None
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constant)
    except (ValueError, _Repeated, RecursionError):
        return None


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def gate(table_name, payload):
    doc = parse_payload(payload)
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
        return "bad_envelope", None
    n = len(doc["data"])
    if not 1 <= n <= 1000:
        return "bad_size", n
    if table_name not in TABLE_COLUMNS:
        return "unknown_table", n
    return "passed", n


def check_record(table, rec):
    cols = TABLE_COLUMNS[table]
    obj = rec if isinstance(rec, dict) else {}
    missing = [f"Missing value in column: {c}" for c, _ in cols if obj.get(c) is None]
    wrong = [f"Invalid type for column {c}: Expected {t}, got {kind(obj[c])}"
             for c, t in cols if obj.get(c) is not None and kind(obj[c]) != t]
    msg = "; ".join(missing + wrong)
    return (not msg), (msg or None)


def constraint(table, rec):
    names = [c for c, _ in TABLE_COLUMNS[table]]
    if any(k not in names for k in rec):
        return "extra_key"
    if any(not INT32[0] <= rec[c] <= INT32[1] for c, t in TABLE_COLUMNS[table] if t == "int"):
        return "int_overflow"
    if any(too_long(rec[c]) for c, t in TABLE_COLUMNS[table] if t == "string"):
        return "too_long"
    if table == "hired_employees" and parse_iso(rec["datetime"]) is None:
        return "bad_datetime"
    return None


def whole_number(v):
    """The 32-bit integer that a text or a number with a fraction stands for, else None."""
    if isinstance(v, str):
        return parse_int(v)[0]
    if isinstance(v, float) and v == v // 1 and INT32[0] <= v <= INT32[1]:
        return int(v)
    return None


def resubmit(batches, stored, statuses, rows):
    """What is loaded of the records that an ingest left out; rows as ``ingest`` gives them, plus mended."""
    taken = {t: set(ids) for t, ids in stored.items()}
    for table, ident in rows:
        taken[table].add(ident)
    done = {(b, i) for b, i, *_ in rows.values()}
    payloads, out = {b: p for b, _, p in batches}, {}
    for batch_id in sorted(payloads):
        table = statuses[batch_id][0]
        if gate(table, payloads[batch_id])[0] != "passed":
            continue
        for i, rec in enumerate(parse_payload(payloads[batch_id])["data"]):
            if (batch_id, i) in done or not isinstance(rec, dict):
                continue
            whole = {c: whole_number(rec.get(c)) for c, t in TABLE_COLUMNS[table] if t == "int"}
            whole = {c: n for c, n in whole.items() if n is not None}
            rec = {**rec, **whole}
            if check_record(table, rec)[0] and not constraint(table, rec) and rec["id"] not in taken[table]:
                taken[table].add(rec["id"])
                out[(table, rec["id"])] = (batch_id, i, rec[TEXT_COLUMN[table]], parse_iso(rec.get("datetime")),
                                           rec.get("department_id"), rec.get("job_id"), bool(whole))
    return out


def ingest(batches, stored, quarantine=False):
    """Apply batches one by one. ``batches``: (batch_id, table_name, payload); ``stored``: table -> ids.

    Returns (statuses, rows, log, key_violations) as dicts keyed like the plan's outputs.
    """
    stored = {t: set(ids) for t, ids in stored.items()}
    before = {t: set(ids) for t, ids in stored.items()}
    first = {}
    for b in batches:
        first.setdefault(b[0], b)
    statuses, rows, log, keys = {}, {}, {}, {}
    for batch_id in sorted(first):
        _, table, payload = first[batch_id]
        g, n = gate(table, payload)
        if g != "passed":
            statuses[batch_id] = (table, g, n, 0, 0)
            continue
        data = parse_payload(payload)["data"]
        verdicts = [check_record(table, r) for r in data]
        invalid = {i: m for i, (ok, m) in enumerate(verdicts) if not ok}
        valid = [i for i, (ok, _) in enumerate(verdicts) if ok]
        offending, inserted = {}, []
        in_batch = set()
        for i in valid:
            rec = data[i]
            c = constraint(table, rec)
            if c:
                offending[i] = c
                continue
            ident = rec["id"]
            if quarantine:
                if ident in stored[table]:
                    reason = "already_stored" if ident in before[table] or ident not in in_batch else "repeated_in_batch"
                    offending[i] = reason
                    keys[(batch_id, i)] = (ident, reason)
                    continue
                stored[table].add(ident)
                in_batch.add(ident)
                inserted.append(i)
            else:
                if ident in stored[table]:
                    offending[i] = "already_stored"
                elif ident in in_batch:
                    offending[i] = "repeated_in_batch"
                else:
                    in_batch.add(ident)
                    continue
                keys[(batch_id, i)] = (ident, offending[i])
        if quarantine:
            status = "ok" if inserted else "all_rejected"
            logged = {**invalid, **{i: "Constraint violation: " + r for i, r in offending.items()}}
        else:
            if not valid:
                status = "all_rejected"
            elif offending:
                status = "constraint_failed"
            else:
                status = "ok"
                inserted = valid
                stored[table].update(data[i]["id"] for i in valid)
            logged = dict(invalid)
            if status == "constraint_failed":
                logged.update({i: "Constraint violation: " + r for i, r in offending.items()})
        for i in inserted:
            rec = data[i]
            rows[(table, rec["id"])] = (batch_id, i, rec[TEXT_COLUMN[table]],
                                        parse_iso(rec.get("datetime")) if table == "hired_employees" else None,
                                        rec.get("department_id"), rec.get("job_id"))
        for i, m in logged.items():
            log[(batch_id, i)] = ("/insert/" + table, m)
        statuses[batch_id] = (table, status, n, len(inserted), len(logged))
    return statuses, rows, log, keys
