"""CSV and mailbox ingestion over the sf0.01 tables against direct Python implementations."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import re

import pyarrow.parquet as pq
import pytest

from revlens.plans import landed_queries

AS_OF = dt.date(2026, 6, 30)
MONTHS = {m: i for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split(), 1)}


def sha(prefix, *parts):
    joined = "\x1f".join("" if p is None else str(p) for p in parts)
    return prefix + hashlib.sha256(joined.encode("utf-8")).hexdigest()[:32]


def csv_date(raw):
    s = (raw or "").strip()
    if s == "":
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?)?", s)
    try:
        if m:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s)
        if m:
            return dt.date(int(m[3]), int(m[1]), int(m[2]))
        m = re.fullmatch(r"(\d{1,2})\.(\d{1,2})\.(\d{4})", s)
        if m:
            return dt.date(int(m[3]), int(m[2]), int(m[1]))
        m = re.fullmatch(r"(\d{1,2}) ([A-Z][a-z]{2}) (\d{4})", s)
        if m and m[2] in MONTHS:
            return dt.date(int(m[3]), MONTHS[m[2]], int(m[1]))
    except ValueError:
        pass
    return AS_OF


def csv_rating(raw):
    s = (raw or "").strip()
    if not re.fullmatch(r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?", s):
        return 3
    return int(min(max(float(s), 1.0), 5.0))


def role(header):
    tokens = re.findall(r"[^\W\d_]+", header.lower())
    if "id" in tokens:
        return None
    for name, words in [("rating", "rating score star stars grade"), ("date", "date time timestamp created submitted at"),
                        ("text", "review text comment feedback body content")]:
        if set(tokens) & set(words.split()):
            return name
    return None


def brute_csv(uploads):
    out = {}
    for up in uploads:
        text = up["content"]
        text = text[1:] if text.startswith("\ufeff") else text
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r and not (len(r) == 1 and not r[0].strip())]
        if not rows:
            continue
        header, data = rows[0], rows[1:]
        idx = {}
        for i, h in enumerate(header):
            if role(h):
                idx[role(h)] = i
        if "text" not in idx:
            continue
        for n, cells in enumerate(data, 1):
            def cell(r):
                return cells[idx[r]] if r in idx and idx[r] < len(cells) else None

            t = cell("text")
            if t is None or t.strip().lower() in ("", "nan", "na", "n/a", "null"):
                continue
            out[(up["upload_id"], n)] = (sha("csv:", up["app_id"], cell("date"), t), csv_date(cell("date")),
                                         csv_rating(cell("rating")), t)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_matches_python(spark, data_root, folder):
    sf01 = f"{data_root}/{folder}"
    uploads = pq.read_table(f"{sf01}/csv_uploads.parquet").to_pylist()
    want = brute_csv(uploads)
    got = {(r.upload_id, r.row_no): (r.review_id, r.date, r.rating, r.text)
           for r in landed_queries.ingest_csv_reviews(spark, sf01).collect()}
    assert got == want


def mail_date(v):
    m = re.fullmatch(r"(?:[A-Za-z]{3},[ \t]*)?(\d{1,2})[ \t]+([A-Za-z]{3})[ \t]+(\d{4})[ \t]+\d{1,2}:\d{2}(?::\d{2})?"
                     r"(?:[ \t]+(?:[+-]\d{4}|[A-Za-z]{1,5}))?(?:[ \t]*\(.*\))?", v)
    try:
        if m:
            return dt.date(int(m[3]), MONTHS[m[2].title()], int(m[1])) if m[2].title() in MONTHS else None
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?: ?(?:Z|[+-]\d{2}:?\d{2}))?)?", v)
        if m:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", v)
        if m:
            return dt.date(int(m[3]), int(m[1]), int(m[2]))
    except ValueError:
        return None
    return None


def brute_mail(boxes):
    out = {}
    for box in boxes:
        text = box["raw"].decode("utf-8", errors="ignore").replace("\r\n", "\n")
        for no, piece in enumerate(text.split("\n---\n"), 1):
            if not piece.strip():
                continue
            lines = piece.strip().split("\n")
            blank = next((i for i, l in enumerate(lines) if not l.strip()), None)
            headers = [l.strip() for l in (lines[:blank] if blank is not None else lines)]
            body_lines = lines[blank + 1:] if blank is not None else []
            sender = subject = ""
            date_text = None
            for h in headers:
                low = h.lower()
                if low.startswith("from:"):
                    sender = h[5:].strip()
                elif low.startswith("subject:"):
                    subject = h[8:].strip()
                elif low.startswith("date:") and mail_date(h[5:].strip()) is not None:
                    date_text = h[5:].strip()
            body = "\n".join(l for l in body_lines if not l.strip().startswith(">")).strip()
            body = re.sub(r"\n(?:--|-- |__)(?:\n.*)?$", "", body, flags=re.S).strip()
            if len(body) < 10:
                continue
            out[(box["mailbox_id"], no)] = (sha("mail:", box["app_id"], sender, date_text, body),
                                            mail_date(date_text) if date_text else AS_OF, body, subject, sender)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_email_matches_python(spark, data_root, folder):
    sf01 = f"{data_root}/{folder}"
    boxes = pq.read_table(f"{sf01}/mailboxes.parquet").to_pylist()
    want = brute_mail(boxes)
    got = {(r.mailbox_id, r.message_no): (r.review_id, r.date, r.text, r.subject, r.sender)
           for r in landed_queries.ingest_email_feedback(spark, sf01).collect()}
    assert got.keys() == want.keys()
    assert got == want


def brute_app_store(pages, apps):
    import json

    by_store = {a["store_app_id"]: a["app_id"] for a in apps}
    best = {}
    for p in pages:
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        entries = ((body or {}).get("feed") or {}).get("entry") if isinstance(body, dict) else None
        if entries is None:
            continue
        if isinstance(entries, dict):
            entries = [entries]
        for no, e in enumerate(entries, 1):
            if not isinstance(e, dict) or "im:name" in e and e["im:name"] is not None:
                continue
            rid = (e.get("id") or {}).get("label")
            if rid is None:
                continue
            label = (e.get("im:rating") or {}).get("label")
            if label is None:
                rating = 3
            elif re.fullmatch(r"[+-]?[0-9]+", str(label)) and -2**31 <= int(label) < 2**31:
                rating = int(label)
            else:
                continue
            updated = str((e.get("updated") or {}).get("label") or "")[:10]
            try:
                date = dt.date.fromisoformat(updated) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", updated) else AS_OF
            except ValueError:
                date = AS_OF
            text = (e.get("content") or {}).get("label")
            row = (by_store.get(p["store_app_id"]), date, rating, "" if text is None else text, p["page_id"], no)
            key = (p["fetched_at"], p["page_id"], -no)
            if rid not in best or key > best[rid][0]:
                best[rid] = (key, row)
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_app_store_matches_python(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    pages = pq.read_table(f"{path}/appstore_pages.parquet").to_pylist()
    apps = pq.read_table(f"{path}/apps.parquet").to_pylist()
    want = brute_app_store(pages, apps)
    got = {r.review_id: (r.app_id, r.date, r.rating, r.text, r.page_id, r.entry_no)
           for r in landed_queries.ingest_app_store_feed(spark, path).collect()}
    assert got == want
