"""Independent single-machine computation of the study tables, for comparison.

Written directly from the table definitions with the standard library and
pandas, row by row where that is simplest. It is slow and only meant for the
small test folders.
"""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pandas as pd
import pyarrow.parquet as pq

H = 0.00724
CUISINES = [
    ("cuisine_pizza", "pizza"), ("cuisine_chinese", "chinese"), ("cuisine_italian", "italian"),
    ("cuisine_mexican", "mexican"), ("cuisine_american", "american"), ("cuisine_asian", "asian"),
    ("cuisine_japanese", "japanese"), ("cuisine_indian", "indian"), ("cuisine_thai", "thai"),
    ("cuisine_vietnamese", "vietnamese"), ("cuisine_korean", "korean"), ("cuisine_spanish", "spanish"),
    ("cuisine_french", "french"), ("cuisine_middle_eastern", "middle"), ("cuisine_burger", "burger"),
    ("cuisine_seafood", "seafood"), ("cuisine_vegetarian", "vegetarian"), ("cuisine_vegan", "vegan"),
    ("cuisine_cafe", "cafe"), ("cuisine_deli", "deli"),
]


def read(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def round_half_up(q: Fraction, places: int = 3) -> float:
    d = Decimal(q.numerator) / Decimal(q.denominator)
    return float(d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _reject(_):
    raise ValueError("non-finite number")


def classify(raw: bytes):
    text = raw.decode("utf-8", "replace").strip()
    if not text:
        return "blank", None
    try:
        obj = json.loads(text, parse_constant=_reject)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    return "valid", obj


def _typed(v, kind):
    if kind == "string":
        return v if isinstance(v, str) else None
    if isinstance(v, bool):
        return None
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) else None
    if kind == "int":
        return v if isinstance(v, int) and -(2**31) <= v < 2**31 else None


FIELDS = [("business_id", "string"), ("name", "string"), ("city", "string"), ("state", "string"),
          ("latitude", "double"), ("longitude", "double"), ("stars", "double"), ("review_count", "int"),
          ("categories", "string")]


def business_records(folder: str) -> pd.DataFrame:
    lines = read(folder, "business_lines")
    rows = []
    for line_no, raw in zip(lines["line_no"], lines["line"]):
        kind, obj = classify(bytes(raw))
        if kind == "valid":
            rows.append({"line_no": int(line_no), **{f: _typed(obj.get(f), k) for f, k in FIELDS}})
    return pd.DataFrame(rows, columns=["line_no"] + [f for f, _ in FIELDS])


def line_kinds(folder: str) -> dict:
    lines = read(folder, "business_lines")
    kinds = [classify(bytes(raw))[0] for raw in lines["line"]]
    return {k: kinds.count(k) for k in ("valid", "blank", "malformed")}


def candidates(folder: str, city="Philadelphia", state="PA") -> pd.DataFrame:
    rec = business_records(folder)
    keep = rec.apply(
        lambda r: isinstance(r["categories"], str) and "Restaurants" in r["categories"]
        and r["city"] == city and r["state"] == state and r["business_id"] is not None,
        axis=1,
    )
    return rec[keep].drop(columns=["city", "state"]).reset_index(drop=True)


def cleaned_reviews(folder: str) -> pd.DataFrame:
    cand = candidates(folder)
    feed = read(folder, "review_feed")
    r = feed[feed["business_id"].isin(set(cand["business_id"]))]
    r = r[r["review_id"].notna() & r["business_id"].notna() & r["date"].notna()].copy()
    r["date"] = [datetime.strptime(t, "%Y-%m-%d %H:%M:%S").date() for t in r["date"]]
    r = r[[2013 <= d.year <= 2019 for d in r["date"]]]
    r = r.sort_values("file_pos", kind="stable").drop_duplicates("review_id", keep="first")
    counts = r["business_id"].value_counts()
    r = r[r["business_id"].isin(set(counts[counts >= 10].index))].copy()
    r["stars"] = r["stars"].astype(int)
    return r[["review_id", "business_id", "user_id", "stars", "date", "useful", "funny", "cool"]].reset_index(drop=True)


def active_restaurants(folder: str) -> pd.DataFrame:
    cand = candidates(folder)
    ids = set(cleaned_reviews(folder)["business_id"])
    a = cand[cand["business_id"].isin(ids)].sort_values("line_no").drop_duplicates("business_id", keep="first")
    a = a.copy()
    a["categories"] = a["categories"].fillna("")
    return a.drop(columns=["line_no"]).reset_index(drop=True)


def daily_counts(folder: str) -> pd.DataFrame:
    r = cleaned_reviews(folder)
    return r.groupby(["business_id", "date"]).size().rename("daily_review_count").reset_index()


NULLS = {"", "NaN", "nan", "NA", "N/A", "NULL", "null", "None"}
WX = [("time", "time", "date"), ("temperature_2m_max", "temperature_2m_max", "double"),
      ("temperature_2m_mean", "temperature_2m_mean", "double"), ("temperature_2m_min", "temperature_2m_min", "double"),
      ("weather_code (wmo code)", "weather_code", "int"), ("precipitation_sum (inch)", "precipitation_sum", "double")]


def _wx_value(text, kind):
    if text is None or text in NULLS:
        return None
    try:
        if kind == "date":
            return datetime.strptime(text, "%Y-%m-%d").date()
        if kind == "int":
            return int(text)
        return float(text)
    except ValueError:
        return None


def weather_rows(folder: str, lines: pd.DataFrame | None = None) -> pd.DataFrame:
    lines = (read(folder, "weather_lines") if lines is None else lines).sort_values(["file_name", "line_no"])
    rows = []
    for fname, grp in lines.groupby("file_name"):
        by_no = dict(zip(grp["line_no"], grp["line"]))
        header = by_no.get(4, "").split(",") if 4 in by_no else None
        for no, text in by_no.items():
            if no <= 4 or text == "":
                continue
            fields = text.split(",")
            row = {"file_name": fname, "line_no": int(no)}
            for hname, out, kind in WX:
                raw = None
                if header is not None and hname in header:
                    i = header.index(hname)
                    raw = fields[i] if i < len(fields) else None
                row[out] = _wx_value(raw, kind)
            rows.append(row)
    return pd.DataFrame(rows)


def daily_weather(folder: str, lines: pd.DataFrame | None = None) -> pd.DataFrame:
    w = weather_rows(folder, lines).rename(columns={
        "time": "weather_date", "temperature_2m_max": "temp_max", "temperature_2m_mean": "temp_avg",
        "temperature_2m_min": "temp_min", "precipitation_sum": "precipitation"})
    w = w[w["weather_date"].notna() & w["temp_avg"].notna() & w["precipitation"].notna()]
    w = w.sort_values(["file_name", "line_no"]).drop_duplicates("weather_date", keep="first")
    return w[["weather_date", "temp_max", "temp_avg", "temp_min", "weather_code", "precipitation"]].reset_index(drop=True)


def competition(rest: pd.DataFrame, h: float = H) -> pd.DataFrame:
    pts = list(rest[["business_id", "latitude", "longitude", "stars"]].itertuples(index=False))
    out = []
    for a in pts:
        n, stars = 0, []
        for b in pts:
            if a.business_id == b.business_id:
                continue
            if any(pd.isna(v) for v in (a.latitude, a.longitude, b.latitude, b.longitude)):
                continue
            if a.latitude - h <= b.latitude <= a.latitude + h and a.longitude - h <= b.longitude <= a.longitude + h:
                n += 1
                if not pd.isna(b.stars):
                    stars.append(Fraction(b.stars))
        mean = round_half_up(sum(stars, Fraction(0)) / len(stars)) if stars else None
        out.append({"business_id": a.business_id, "nearby_restaurant_count": n, "avg_nearby_stars": mean})
    return pd.DataFrame(out)


def trailing(daily: pd.DataFrame, sizes=(7, 14, 30)) -> pd.DataFrame:
    out = []
    for bid, grp in daily.sort_values(["business_id", "date"]).groupby("business_id", sort=False):
        counts = list(grp["daily_review_count"])
        for i, (d, c) in enumerate(zip(grp["date"], counts)):
            row = {"business_id": bid, "date": d, "daily_review_count": c,
                   "previous_day_review_count": counts[i - 1] if i else None}
            for n in sizes:
                prev = counts[max(0, i - n):i]
                row[f"moving_avg_{n}_day"] = round_half_up(Fraction(sum(prev), len(prev))) if prev else None
            out.append(row)
    return pd.DataFrame(out)


HOLIDAYS = {(1, 1), (2, 14), (11, 23), (11, 24), (11, 25), (11, 26), (12, 25), (12, 26)}
SEASONS = {12: "winter", 1: "winter", 2: "winter", 3: "spring", 4: "spring", 5: "spring",
           6: "summer", 7: "summer", 8: "summer", 9: "fall", 10: "fall", 11: "fall"}


def features(folder: str) -> pd.DataFrame:
    wx = {r.weather_date: r for r in daily_weather(folder).itertuples(index=False)}
    return features_of(daily_counts(folder), active_restaurants(folder), lambda _, d: wx.get(d))


def all_locality_features(folder: str) -> pd.DataFrame:
    """Daily features of every city, with the weather of the restaurant's own city."""
    first, daily = all_locality(folder)
    lines = read(folder, "city_weather_lines")
    wx = {(*place, r.weather_date): r for place, mine in lines.groupby(["city", "state"])
          for r in daily_weather(folder, mine).itertuples(index=False)}
    wx |= {("Philadelphia", "PA", r.weather_date): r for r in daily_weather(folder).itertuples(index=False)}
    first = first[first["business_id"].isin(set(daily["business_id"]))]
    place = {r.business_id: (r.city, r.state) for r in first.itertuples()}
    counts = daily[["business_id", "date", "daily_review_count"]]
    rows = features_of(counts, first.fillna({"categories": ""}), lambda b, d: wx.get((*place[b], d)))
    return rows.merge(first[["business_id", "city", "state"]], on="business_id")


def features_of(daily: pd.DataFrame, rest: pd.DataFrame, weather_of) -> pd.DataFrame:
    t = trailing(daily)
    comp = competition(rest).set_index("business_id")
    rest = rest.set_index("business_id")
    rows = []
    for r in t.to_dict("records"):
        d: date = r["date"]
        w = weather_of(r["business_id"], d)
        p = None if w is None else w.precipitation
        ta = None if w is None else w.temp_avg
        info = rest.loc[r["business_id"]]
        cats = info["categories"].lower()
        r.update({
            "day_of_week": (d.weekday() + 1) % 7, "day_of_month": d.day, "day_name": d.strftime("%A"),
            "month": d.month, "year": d.year, "is_weekend": int(d.weekday() >= 5),
            "is_holiday": int((d.month, d.day) in HOLIDAYS), "season": SEASONS[d.month],
            "temp_max": None if w is None else w.temp_max, "temp_avg": ta,
            "temp_min": None if w is None else w.temp_min, "weather_code": None if w is None else w.weather_code,
            "precipitation": p,
            "has_precipitation": int(p is not None and p > 0), "heavy_precipitation": int(p is not None and p > 0.1),
            "is_freezing": int(ta is not None and ta < 32),
            "restaurant_name": info["name"], "restaurant_stars": info["stars"],
            "total_review_count": info["review_count"], "latitude": info["latitude"],
            "longitude": info["longitude"], "categories": info["categories"],
            **{col: int(word in cats) for col, word in CUISINES},
            "nearby_restaurant_count": comp.loc[r["business_id"], "nearby_restaurant_count"],
            "avg_nearby_stars": comp.loc[r["business_id"], "avg_nearby_stars"],
        })
        rows.append(r)
    return pd.DataFrame(rows)


def _mode(values):
    vals = [v for v in values if v is not None and not (isinstance(v, float) and pd.isna(v))]
    if not vals:
        return None
    counts = {}
    for v in vals:
        counts[v] = counts.get(v, 0) + 1
    best = max(counts.values())
    return min(v for v, c in counts.items() if c == best)


def _earliest(dates, values):
    pairs = [(d, v) for d, v in zip(dates, values) if v is not None and not pd.isna(v)]
    return min(pairs)[1] if pairs else None


def _mean(values):
    vals = [v for v in values if v is not None and not pd.isna(v)]
    return sum(vals) / len(vals) if vals else None


def weekly(feat: pd.DataFrame) -> pd.DataFrame:
    feat = feat.copy()
    iso = [d.isocalendar() for d in feat["date"]]
    feat["iso_year"] = [i[0] for i in iso]
    feat["iso_week"] = [i[1] for i in iso]
    rows = []
    for (bid, y, wk), g in feat.groupby(["business_id", "iso_year", "iso_week"]):
        dates = list(g["date"])

        def notnull(col, g=g):
            return [v for v in g[col] if v is not None and not pd.isna(v)]

        row = {"business_id": bid, "year": y, "week": wk,
               "weekly_review_count": int(g["daily_review_count"].sum()),
               "month": _earliest(dates, list(g["month"])), "season": _mode(list(g["season"])),
               "temp_max": max(notnull("temp_max"), default=None), "temp_avg": _mean(list(g["temp_avg"])),
               "temp_min": min(notnull("temp_min"), default=None), "weather_code": _mode(list(g["weather_code"])),
               "precipitation": float(sum(notnull("precipitation"))),
               "has_precipitation": int(g["has_precipitation"].max()),
               "heavy_precipitation": int(g["heavy_precipitation"].max()),
               "is_freezing": int(g["is_freezing"].max()), "is_holiday": int(g["is_holiday"].max()),
               "num_holiday_days": int(g["is_holiday"].sum()),
               "moving_avg_14_day": _mean(list(g["moving_avg_14_day"])),
               "moving_avg_30_day": _mean(list(g["moving_avg_30_day"]))}
        for col in ["restaurant_stars", "total_review_count", "nearby_restaurant_count", "avg_nearby_stars"] + [
            c for c, _ in CUISINES
        ]:
            row[col] = _earliest(dates, list(g[col]))
        rows.append(row)
    w = pd.DataFrame(rows).sort_values(["business_id", "year", "week"])
    w["prev_week_review_count"] = w.groupby("business_id")["weekly_review_count"].shift(1)
    return w.reset_index(drop=True)


def all_locality(folder: str):
    """Restaurant records of every city (first line per id) and their cleaned daily counts."""
    rec = business_records(folder)
    tagged = pd.Series([isinstance(c, str) and "Restaurants" in c for c in rec["categories"]], index=rec.index)
    rest = rec[tagged & rec["business_id"].notna()]
    first = rest.sort_values("line_no").drop_duplicates("business_id", keep="first")
    feed = read(folder, "review_feed")
    r = feed[feed["business_id"].isin(set(rest["business_id"]))]
    r = r[r["review_id"].notna() & r["business_id"].notna() & r["date"].notna()].copy()
    r["date"] = [datetime.strptime(t, "%Y-%m-%d %H:%M:%S").date() for t in r["date"]]
    r = r[[2013 <= d.year <= 2019 for d in r["date"]]]
    r = r.sort_values("file_pos", kind="stable").drop_duplicates("review_id", keep="first")
    counts = r["business_id"].value_counts()
    r = r[r["business_id"].isin(set(counts[counts >= 10].index))]
    daily = r.groupby(["business_id", "date"]).size().rename("daily_review_count").reset_index()
    daily = daily.merge(first[["business_id", "city", "state"]], on="business_id", how="left")
    return first, daily
