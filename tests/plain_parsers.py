"""Straightforward Python parsers of landed deliveries, used to check the Spark parsers.

They follow the feed rules line by line with the csv module, one file at a time."""

from __future__ import annotations

import csv
import re
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

GRID_TIME = ["datetime", "Datetime", "DateTime", "timestamp", "Date"]
GRID_LOAD = ["consumption", "Consumption", "load", "Load", "total_consumption", "Power Consumption Breakdown (MW)"]
PLAIN = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
WEATHER = {
    "temp_c": ["Temp (°C)", "Temp (C)"],
    "windspeed_kmh": ["Wind Spd (km/h)", "Wind Speed (km/h)"],
    "precip_mm": ["Precip. Amount (mm)", "Total Precip (mm)"],
    "humidity_pct": ["Rel Hum (%)", "Relative Humidity (%)"],
}
HOUR_COLS = ["Time", "Time (LST)", "Hour (LST)", "Hour"]


def num(text):
    if text is None or not PLAIN.match(text):
        return None
    return float(text.strip())


def parse_time(text):
    if text is None:
        return None
    t = text.strip()
    for fmt in ("%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%M"):
        try:
            return datetime.strptime(t, fmt)
        except ValueError:
            pass
    return None


def rows_of(line):
    return next(csv.reader([line]), [])


def grid(file_id, path, body):
    text = body.decode("utf-8", "replace")
    lines = re.split(r"\r?\n", text)
    header = rows_of(lines[0]) if lines[0] else []
    ti = next((header.index(a) for a in GRID_TIME if a in header), None)
    li = next((header.index(a) for a in GRID_LOAD if a in header), None)
    if ti is None or li is None:
        return []
    out = []
    zone = ZoneInfo("Canada/Atlantic")
    for n, line in enumerate(lines[1:], start=1):
        cells = rows_of(line)
        if len(cells) > len(header):
            continue
        t = parse_time(cells[ti]) if ti < len(cells) else None
        v = num(cells[li]) if li < len(cells) else None
        if t is None or v is None:
            continue
        local = t.replace(tzinfo=timezone.utc).astimezone(zone).replace(tzinfo=None)
        out.append((path.split("/")[2], local, v, file_id, n))
    return out


def interconnect(file_id, path, body):
    lines = re.split(r"\r?\n", body.decode("utf-8", "replace"))
    header = [h.strip().upper() for h in rows_of(lines[0])]
    vi = next((i for i, h in enumerate(header) if h == "NS" or ("NS" in h and "LOAD" in h)), None)
    ti = next((i for i, h in enumerate(header) if "DATE" in h or "TIME" in h or "HOUR" in h), None)
    if vi is None or ti is None:
        return []
    out = []
    for n, line in enumerate(lines[1:], start=1):
        cells = rows_of(line)
        if len(cells) > len(header):
            continue
        t = parse_time(cells[ti]) if ti < len(cells) else None
        v = num(cells[vi]) if vi < len(cells) else None
        if t is not None and v is not None:
            out.append((path.split("/")[2], t, v, file_id, n))
    return out


def report(file_id, path, landed_at, body):
    html = body.decode("utf-8", "replace")
    value, stamp = None, None
    for table in re.findall(r"(?is)<table[^>]*>(.*?)</table>", html):
        for row in re.findall(r"(?is)<tr[^>]*>(.*?)</tr>", table):
            cells = [re.sub(r"<[^>]+>", "", c).strip() for c in re.findall(r"(?is)<t[dh][^>]*>(.*?)</t[dh]>", row)]
            if not cells:
                continue
            if "Net Load" in cells[0] and len(cells) > 1:
                v = num(cells[1].replace(",", ""))
                if v is not None:
                    value = v
            if "Last Updated" in cells[0]:
                m = re.search(r"(\d{1,2}-[A-Za-z]{3}-\d{2}\s+\d{1,2}:\d{2}:\d{2})", cells[0])
                if m:
                    try:
                        stamp = datetime.strptime(re.sub(r"\s+", " ", m.group(1)), "%d-%b-%y %H:%M:%S")
                    except ValueError:
                        pass
    if value is None:
        return []
    return [(file_id, path.split("/")[2], stamp or landed_at, value)]


def weather(file_id, path, body):
    lines = re.split(r"\r?\n", body.decode("latin-1"))
    h = next((i for i, l in enumerate(lines) if "Date/Time" in l), None)
    if h is None:
        h = next((i for i, l in enumerate(lines) if i > 0 and lines[i - 1].strip() == "" and "," in l), None)
    if h is None:
        return []
    header = [x.strip() for x in rows_of(lines[h])]
    dt = next((i for i, c in enumerate(header) if c.startswith("Date") or "Date/Time" in c), None)
    parts = None
    if dt is None and all(c in header for c in ("Year", "Month", "Day")):
        hc = next((header.index(c) for c in HOUR_COLS if c in header), None)
        if hc is not None:
            parts = (header.index("Year"), header.index("Month"), header.index("Day"), hc)
    if dt is None and parts is None:
        return []
    cols = {}
    for m, aliases in WEATHER.items():
        for a in aliases:
            idx = next((i for i, c in enumerate(header) if a in c), None)
            if idx is not None:
                cols[m] = idx
    out = []
    for n, line in enumerate(lines[h + 1:], start=1):
        cells = rows_of(line)
        if len(cells) > len(header):
            continue
        def cell(i, cells=cells):
            return cells[i].strip() if i is not None and i < len(cells) else None

        if dt is not None:
            t = parse_time(cell(dt))
        else:
            try:
                y, mo, d = (int(cell(parts[0])), int(cell(parts[1])), int(cell(parts[2])))
                hr = int(cell(parts[3]).split(":")[0])
                t = datetime(y, mo, d, hr)
            except (TypeError, ValueError, AttributeError):
                t = None
        if t is None:
            continue
        vals = {m: (num(cells[cols[m]]) if m in cols and cols[m] < len(cells) else None) for m in WEATHER}
        out.append((path.split("/")[2], t, vals["temp_c"], vals["windspeed_kmh"], vals["precip_mm"], vals["humidity_pct"], file_id, n))
    return out
