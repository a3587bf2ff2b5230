"""Small raw inputs built by the tests.

All names, ids and texts here are made up for the tests.
"""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq


def business_line(business_id, categories="Restaurants, Pizza", city="Philadelphia", state="PA",
                  latitude=39.95, longitude=-75.16, stars=4.0, review_count=20, name=None) -> bytes:
    rec = {"business_id": business_id, "name": name or f"Place {business_id}", "city": city, "state": state,
           "latitude": latitude, "longitude": longitude, "stars": stars, "review_count": review_count,
           "categories": categories}
    return json.dumps(rec).encode("utf-8")


def review(review_id, business_id, date, file_pos, stars=4.0, user_id="u1", useful=0, funny=0, cool=0, text="ok"):
    return {"review_id": review_id, "user_id": user_id, "business_id": business_id, "stars": stars,
            "useful": useful, "funny": funny, "cool": cool, "text": text, "date": date, "file_pos": file_pos}


WEATHER_HEADER = "time,temperature_2m_max,temperature_2m_mean,temperature_2m_min,weather_code (wmo code),precipitation_sum (inch)"


def write_inputs(folder: str, lines: list[bytes], reviews: list[dict], weather: list[tuple[str, int, str]] | None = None):
    pq.write_table(
        pa.table({"line_no": pa.array(range(1, len(lines) + 1), pa.int64()), "line": pa.array(lines, pa.binary())}),
        f"{folder}/business_lines.parquet",
    )
    cols = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date", "file_pos"]
    types = [pa.string(), pa.string(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.int32(), pa.string(),
             pa.string(), pa.int64()]
    pq.write_table(
        pa.table({c: pa.array([r[c] for r in reviews], t) for c, t in zip(cols, types)}),
        f"{folder}/review_feed.parquet",
    )
    if weather is None:
        weather = [("wx_2019.csv", 1, "meta"), ("wx_2019.csv", 2, "meta"), ("wx_2019.csv", 3, ""),
                   ("wx_2019.csv", 4, WEATHER_HEADER)]
    pq.write_table(
        pa.table({"file_name": pa.array([w[0] for w in weather], pa.string()),
                  "line_no": pa.array([w[1] for w in weather], pa.int32()),
                  "line": pa.array([w[2] for w in weather], pa.string())}),
        f"{folder}/weather_lines.parquet",
    )
