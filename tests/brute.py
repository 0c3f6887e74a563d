"""Plain-Python reference implementations used as brute-force checks on small inputs."""

from __future__ import annotations

import csv
import datetime
import hashlib
import io
import json


def lower_keys(obj):
    """A JSON object with keys lower-cased; the last of equal keys wins."""
    out = {}
    for k, v in obj.items():
        out[k.lower()] = v
    return out


def decode_page(body: str):
    top = lower_keys(json.loads(body))
    subjects = top.get("subjects") or []
    return int(top.get("count") or 0), [lower_keys(s) for s in subjects]


def crosswalk_rows(pages):
    """(ehb_id, system, external_id, organization_id, org_subject_id, dob, created, payload_id) per record."""
    rows = []
    for payload_id, body in pages:
        _, subjects = decode_page(body)
        for s in subjects:
            for r in s.get("external_records") or []:
                r = lower_keys(r)
                rows.append((
                    int(s.get("id") or 0), int(r.get("external_system_id") or 0), r.get("record_id") or "",
                    str(int(s.get("organization_id") or 0)), s.get("organization_subject_id") or "",
                    datetime.date.fromisoformat(s["dob"]),
                    datetime.datetime.fromisoformat(r["created"]), payload_id))
    return rows


def csv_records(body: str):
    """Data records of a CSV page (header dropped, blank lines skipped), '' read as None."""
    recs = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    return [[v if v != "" else None for v in r] for r in recs[1:]]


def md5_hex(i: int) -> str:
    return hashlib.md5(str(i).encode()).hexdigest()
