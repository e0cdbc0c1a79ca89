"""Jobs against plain-Python implementations written from their descriptions: a
second, independent statement of the same results."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import re

import pandas as pd
import pytest

from quarry.plans import ads, ingest, messages, search, server_logs
from tests.conftest import sf_dir

FOLDERS = ["sf0.01", "odd"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def landed(folder):
    return pd.read_parquet(f"{sf_dir(folder)}/landed_lines.parquet")


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyword_spend_top(spark, folder):
    lines = landed(folder)
    stop = set(lines[lines.path == "campaign/stop_words.txt"].value)
    totals = collections.Counter()
    for value in lines[lines.path.str.startswith("campaign/keyword_report")].value:
        f = value.split(",")
        if len(f) < 11 or not DECIMAL.fullmatch(f[10]):
            continue
        cost = decimal.Decimal(f[10]).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        for token in f[0].split(" "):
            if token and token.lower() not in stop:
                totals[token.lower()] += cost
    want = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:17]
    got = [(r.word, r.total_cost) for r in sorted(search.keyword_spend_top(spark, sf_dir(folder)).collect(), key=lambda r: r.rank)]
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_average_friends_by_age(spark, folder):
    lines = landed(folder)
    by_age = collections.defaultdict(list)
    for value in lines[lines.path.str.startswith("social/friends")].value:
        f = value.split("::")
        if len(f) >= 4 and INTEGER.fullmatch(f[2]) and INTEGER.fullmatch(f[3]):
            by_age[int(f[2])].append(int(f[3]))
    want = sorted(((age, sum(v) // len(v)) for age, v in by_age.items()), key=lambda t: (-t[1], t[0]))
    assert [(r.age, r.avg_friends) for r in ingest.average_friends_by_age(spark, sf_dir(folder)).collect()] == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_log_monthly_counts(spark, folder):
    logs = pd.read_parquet(f"{sf_dir(folder)}/server_logs.parquet")
    counts = collections.Counter()
    for level, text in zip(logs.level, logs.datetime):
        if level is None or text is None:
            continue
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", text)
        if not m:
            continue
        try:
            ts = dt.datetime(*map(int, m.groups()))
        except ValueError:
            continue
        counts[(level, ts.month)] += 1
    want = sorted((lv, mo, dt.date(2000, mo, 1).strftime("%B"), n) for (lv, mo), n in counts.items())
    assert sorted(tuple(r) for r in server_logs.log_monthly_counts(spark, sf_dir(folder)).collect()) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_campaign_click_through(spark, folder):
    imps = pd.read_parquet(f"{sf_dir(folder)}/ad_impressions.parquet")
    clicks = pd.read_parquet(f"{sf_dir(folder)}/ad_clicks.parquet")
    pairs = imps.merge(clicks, left_on="impression_id", right_on="click_id")
    pairs = pairs[(pairs.click_time >= pairs.impression_time) & (pairs.click_time <= pairs.impression_time + pd.Timedelta(minutes=15))]
    imps["campaign_name"] = imps.campaign_name.fillna("<none>")
    pairs["campaign_name"] = pairs.campaign_name.fillna("<none>")
    shown = imps.groupby("campaign_name").impression_id.nunique()
    clicked = pairs.groupby("campaign_name").impression_id.nunique()
    want = {k: (int(shown[k]), int(clicked.get(k, 0))) for k in shown.index}
    got = {("<none>" if r.campaign_name is None else r.campaign_name): (r.impressions, r.clicked) for r in ads.campaign_click_through(spark, sf_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_quotes(spark, folder):
    lines = landed(folder)
    want = {}
    for path, line_no, value in zip(lines.path, lines.line_no, lines.value):
        if not path.startswith("market/"):
            continue
        f = value.split(",")
        date = None
        m = re.fullmatch(r"([A-Z][a-z]{2}) ([0-9]{1,2}) ([0-9]{4})", f[1]) if len(f) > 1 else None
        if m and m.group(1) in MONTHS:
            try:
                date = dt.date(int(m.group(3)), MONTHS.index(m.group(1)) + 1, int(m.group(2)))
            except ValueError:
                date = None
        if date is None:
            want[(path, line_no)] = (None, None, None, "bad_date")
        elif len(f) < 3 or not DECIMAL.fullmatch(f[2]):
            want[(path, line_no)] = (None, None, None, "bad_price")
        else:
            want[(path, line_no)] = (f[0], date, float(f[2]), None)
    got = {(r.path, r.line_no): (r.company, r.quote_date, r.price, r.error) for r in ingest.validate_quotes(spark, sf_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_order_messages(spark, folder):
    frame = pd.read_parquet(f"{sf_dir(folder)}/order_messages.parquet")
    frame = frame[frame.topic == "orders"].drop_duplicates(["topic", "partition", "offset"])
    want = {}
    for part, offset, raw in zip(frame.partition, frame.offset, frame.value):
        f = [] if raw is None else bytes(raw).decode().split(",")
        if len(f) < 4:
            want[(part, offset)] = (None, None, None, None, "missing_field")
            continue
        oid = int(f[0]) if INTEGER.fullmatch(f[0]) else None
        cid = int(f[2]) if INTEGER.fullmatch(f[2]) else None
        when = None
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,9}))?", f[1])
        if m:
            micros = int((m.group(8) or "0").ljust(6, "0")[:6])
            try:
                when = dt.datetime(*map(int, m.groups()[:6]), micros)
            except ValueError:
                when = None
        error = "bad_id" if oid is None else "bad_time" if when is None else "bad_customer" if cid is None else None
        want[(part, offset)] = (oid, when, cid, f[3], None) if error is None else (None, None, None, None, error)
    got = {
        (r.partition, r.offset): (r.order_id, r.order_time, r.customer_id, r.status, r.error)
        for r in messages.parse_order_messages(spark, sf_dir(folder)).collect()
    }
    assert got == want


def _trim(text):
    return text.strip("".join(chr(i) for i in range(33)))


def _number_unit(raw):
    parts = raw.split(" ")
    return parts[0], (parts[1] if len(parts) > 1 else "")


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_sales_extract(spark, folder):
    from quarry.plans.ingest import EXTRACT_FIELDS

    lines = landed(folder)
    lines = lines[lines.path.str.startswith("extract/") & (lines.line_no > 1)]
    want = {}
    for path, line_no, value in zip(lines.path, lines.line_no, lines.value):
        f = value.split(";")
        if len(f) < 42:
            continue
        row = {}
        for i, name in enumerate(EXTRACT_FIELDS):
            raw, text = f[i], _trim(f[i])
            if name in ("booking_date", "first_registration"):
                m = re.fullmatch(r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})", text)
                try:
                    row[name] = dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1))) if m else None
                except ValueError:
                    row[name] = None
            elif name == "mileage":
                row[name] = int(text) if INTEGER.fullmatch(text) and -(2**31) <= int(text) < 2**31 else None
            elif name == "units":
                number, unit = _number_unit(raw)
                head = re.match(r"[^,.]*", number).group(0)
                row["units"] = int(head) if INTEGER.fullmatch(head) and -(2**31) <= int(head) < 2**31 else None
                row["units_unit"] = unit
            elif name == "revenue":
                number, unit = _number_unit(raw)
                plain = number.replace(".", "").replace(",", ".")
                amount = None
                if DECIMAL.fullmatch(plain):
                    amount = decimal.Decimal(plain).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
                    amount = amount if abs(amount) < decimal.Decimal("10000000") else None
                row["revenue"] = amount
                row["revenue_currency"] = unit
            else:
                row[name] = text
        want[(path, line_no)] = row
    got = {}
    for r in ingest.normalize_sales_extract(spark, sf_dir(folder)).collect():
        d = r.asDict()
        got[(d.pop("path"), d.pop("line_no"))] = d
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_players_json_load(spark, folder):
    import collections as c
    import json

    lines = landed(folder)
    want = c.Counter()
    longs, texts = ("player_id", "age", "team_id"), ("player_name", "role", "country")
    for value in lines[lines.path.str.startswith("players/")].value:
        try:
            record = json.loads(value)
        except ValueError:
            continue
        if not isinstance(record, dict):
            continue
        if any(record.get(k) is not None and type(record[k]) is not int for k in longs):
            continue
        row = []
        for name in ("player_id", "player_name", "age", "role", "team_id", "country"):
            v = record.get(name)
            row.append(v if v is None or name in longs or isinstance(v, str) else json.dumps(v))
        want[tuple(row)] += 1
    got = c.Counter(tuple(r) for r in ingest.players_json_load(spark, sf_dir(folder)).collect())
    assert got == want


def _as_long(text):
    return int(text) if INTEGER.fullmatch(text) and -(2**63) <= int(text) < 2**63 else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_order_text(spark, folder):
    lines = landed(folder)
    want = {}
    for path, line_no, value in zip(lines.path, lines.line_no, lines.value):
        if not path.startswith("orders/"):
            continue
        m = re.fullmatch(r"(\S+) (\S+)\t(\S+),(\S+)", value)
        if not m:
            want[(path, line_no)] = (False, None, None, None)
            continue
        want[(path, line_no)] = (True, _as_long(m.group(1)), _as_long(m.group(3)), m.group(4))
    got = {(r.path, r.line_no): (r.matched, r.order_id, r.customer_id, r.order_status) for r in ingest.parse_order_text(spark, sf_dir(folder)).collect()}
    assert got == want
